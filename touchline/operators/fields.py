"""Which fields the raw events have, by event type."""

from __future__ import annotations

import json
import zlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from touchline.operators import flatten as fl

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}


def _shape(doc: str | None) -> frozenset[tuple]:
    """The path, keys and value types of every object and list within a JSON object; any other text has none.

    Lists have no keys.
    """
    try:
        whole = json.loads(doc or "")
    except ValueError:
        whole = None
    found, open_values = set(), [("", whole)] if isinstance(whole, dict) else []
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            found.add((path, tuple(value), tuple(map(type, value.values()))))
            open_values += [(f"{path}.{k}" if path else k, v) for k, v in value.items() if isinstance(v, (dict, list))]
        else:
            found.add((path, None, frozenset(map(type, value))))
            open_values += [(f"{path}[]", v) for v in value if isinstance(v, (dict, list))]
    return frozenset(found)


def _fields_in(shape: frozenset[tuple]) -> list[tuple[str, str]]:
    found = set()
    for path, keys, types in shape:
        inner = [f"{path}[]"] * len(types) if keys is None else [f"{path}.{k}" if path else k for k in keys]
        found.update(zip(inner, map(KINDS.get, types), strict=True))
    return sorted(found)


def fields_of(doc: str | None) -> list[tuple[str, str]]:
    """The distinct (path, value type) of all values within a JSON object, in order.

    A path has the object keys from the top down, joined by dots, with [] after a key for the entries of its list.
    Any other text has none.
    """
    return _fields_in(_shape(doc))


@lru_cache(maxsize=10_000)
def _packed(shape: frozenset[tuple]) -> bytes:
    return zlib.compress(json.dumps(_fields_in(shape)).encode())


@F.arrow_udf(BinaryType())
def _packed_fields(docs: pa.Array) -> pa.Array:
    return pa.array([_packed(_shape(doc)) for doc in docs.to_pylist()], pa.binary())


@F.arrow_udf(ArrayType(StructType([StructField("path", StringType()), StructField("value_type", StringType())])))
def _unpacked(packed: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct({"path": pa.string(), "value_type": pa.string()}))
    return pa.array([[{"path": p, "value_type": t} for p, t in json.loads(zlib.decompress(x))] for x in packed.to_pylist()], kind)


def event_field_catalog(event_docs: DataFrame) -> DataFrame:
    """(event_type, path, value_type, n_events, n_matches) of every field in the current events.

    Events of a type mostly have one of a few sets of fields, so each set is packed once in a task, and events
    are counted by match and packed set before the sets are taken apart.
    """
    columns = {"event_type": fl.event_columns()["event_type"], "fields": _packed_fields(F.col("doc"))}
    events = fl.current_events(event_docs, columns)
    sets = events.groupBy("event_type", "match_id", "fields").agg(F.count(F.lit(1)).alias("n"))
    return sets.select("event_type", "match_id", "n", F.inline(_unpacked("fields"))).groupBy("event_type", "path", "value_type").agg(
        F.sum("n").alias("n_events"), F.count_distinct("match_id").alias("n_matches"))
