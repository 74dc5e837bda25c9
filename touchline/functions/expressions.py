"""Column expressions used inside the operators.

All of them are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from touchline.functions.schemas import CORRUPT


def text(c: Column) -> Column:
    """Text as decoded, with the empty string turned into NULL."""
    return F.nullif(c, F.lit(""))


def is_json_object(doc: Column, parsed_corrupt: Column) -> Column:
    """True when a document is a JSON object.

    `parsed_corrupt` is the corrupt-record column of a `from_json` parse of `doc`. It is
    NULL for the common case, a well-formed object whose fields all have their declared
    types; only the rows it flags (broken text, scalars, arrays, or a field of another
    type) pay for the strict second parse.
    """
    strict = F.try_parse_json(doc).isNotNull() & F.ltrim(doc).startswith("{")
    return F.when(parsed_corrupt.isNull() & F.rtrim(doc).endswith("}"), F.lit(True)).otherwise(
        F.coalesce(strict, F.lit(False))
    )


def corrupt_of(parsed: Column) -> Column:
    return parsed.getField(CORRUPT)


def file_number(file_name: Column, folder: str) -> Column:
    """The integer in a path `<folder>/<n>.json`, NULL for any other path."""
    digits = F.regexp_extract(file_name, rf"^{folder}/([0-9]+)\.json$", 1)
    return F.when(digits != "", digits.cast("decimal(38,0)").cast("bigint"))


def kind_of(file_name: Column) -> Column:
    """First path segment of a landed file: matches, events or lineups."""
    return F.split(file_name, "/").getItem(0)


def round_div(num: Column, den: Column, scale: int) -> Column:
    """num / den rounded half away from zero to `scale` places, exactly.

    `num` is any exact number (integer or decimal with at most 18 places) and `den` a
    count. The decimal quotient is rounded once at 18 places by Spark, so the result is
    checked against the exact bounds `(t -/+ half) * den` and moved one step when that
    first rounding landed on the wrong side of a half. NULL when den is 0 or NULL.
    """
    n = num.cast(DecimalType(38, 18))
    d = den.cast(DecimalType(20, 0))
    step = Decimal(1).scaleb(-scale)
    half = Decimal(5).scaleb(-scale - 1)
    a = F.abs(n)
    t = F.abs(F.round(F.try_divide(n, d), scale))
    lo = (t - F.lit(half)) * d
    hi = (t + F.lit(half)) * d
    fixed = F.when(a < lo, t - F.lit(step)).when(a >= hi, t + F.lit(step)).otherwise(t)
    signed = F.when(n < 0, -fixed).otherwise(fixed)
    return F.when(d != 0, signed).cast(DecimalType(38, scale))


def round_dec(c: Column, scale: int) -> Column:
    """Exact decimal rounding half away from zero."""
    return F.round(c.cast(DecimalType(38, 18)), scale).cast(DecimalType(38, scale))


def ratio(num: Column, den: Column) -> Column:
    """Unrounded ratio of two sums as a double, NULL on a zero or NULL denominator."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def vs_label(home: Column, away: Column) -> Column:
    """`home vs away`, NULL when either name is NULL."""
    return F.concat(home, F.lit(" vs "), away)
