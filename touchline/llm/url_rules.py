"""Allow and block rules on URLs by a sweep over reversed-host keys."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules that one pass over the URLs applies; they go to every task.
RULES_PER_PASS = 100_000


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, on paths that start with `path`."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; empty without `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: str) -> str:
    """The host's labels from right to left, each ended by a zero character, so that a host's subdomains are
    exactly the keys its own key begins, and sort right after it."""
    return "".join(f"{label}\0" for label in reversed(host.split(".")))


def sweep(hosts: list[str], rules: list[tuple[str, list[Rule]]]) -> Iterator[tuple[str, list[Rule]]]:
    """(host, rules that hold on it) for each host, by merging hosts and rules in key order.

    rules: by host key, in order. A rule's host opens an interval of keys; intervals are
    nested or apart, so the open ones form a stack.
    """
    stack: list[tuple[str, list[Rule]]] = []
    ahead = 0
    for key, host in sorted((host_key(h), h) for h in hosts):
        while ahead < len(rules) and rules[ahead][0] <= key:
            start, own = rules[ahead]
            while stack and not start.startswith(stack[-1][0]):
                stack.pop()
            stack.append((start, own))
            ahead += 1
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        yield host, [r for _, own in stack for r in own]


def _best(column: pa.Array, paths: pa.Array, rules: list[tuple[str, list[Rule]]]) -> pa.Array:
    hosts = column.to_pylist()
    held = dict(sweep(list(set(hosts)), rules))
    found = [max((r for r in held[h] if p.startswith(r.path)), key=lambda r: (len(str(r)), str(r)), default=None) for h, p in zip(hosts, paths.to_pylist(), strict=True)]
    return pa.array([r and {"rule": str(r), "verdict": r.verdict} for r in found], pa.struct([("rule", pa.string()), ("verdict", pa.string())]))


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of `pages` (page_id, url).

    The longest rule whose host and path fit decides. Where none fits, rule is null and the
    verdict is `default`. A null url or one without `://` has an empty host and path and
    fits no rule, unless a rule's host is empty. Rows that repeat are judged again; other
    columns are ignored. Of equal rules the later one holds.

    URLs are not shuffled: each task sweeps its own sorted hosts against the sorted rules,
    at most RULES_PER_PASS of them at a time.
    """
    by_host: dict[str, dict[str, Rule]] = {}
    for r in rules:
        by_host.setdefault(host_key(r.host), {})[r.path] = r
    flat = sorted((key, list(own.values())) for key, own in by_host.items())
    kind = "struct<rule: string, verdict: string>"

    def matched(part: list[tuple[str, list[Rule]]]) -> Column:
        return F.arrow_udf(lambda host, path: _best(host, path, part), kind)(F.col("host"), F.col("path"))

    parts = [matched(flat[i : i + RULES_PER_PASS]) for i in range(0, len(flat), RULES_PER_PASS)]
    longer = lambda a, b: F.when(F.coalesce(F.length(a["rule"]), F.lit(-1)) >= F.coalesce(F.length(b["rule"]), F.lit(-1)), a).otherwise(b)
    found = reduce(longer, parts) if parts else F.lit(None).cast(kind)
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    return urls.withColumn("found", found).select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
