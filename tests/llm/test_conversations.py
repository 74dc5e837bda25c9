"""Conversation operators and token counts against plain Python. All turns and texts are made up for the tests."""

import hashlib
import itertools
import random
from collections import defaultdict
from functools import cache

import pytest

from touchline.llm import conversation_repair, jobs, prefix_trie, token_counts

SPACE = " \t\n\x0b\x0c\r"
COLUMNS = "conv_id bigint, turn bigint, role string, text string, path string, block int, digest string, n int"


def table(spark, rows):
    """Turns with columns whose names the operators use inside."""
    return spark.createDataFrame([(*r, "x", 1, None, 2) for r in rows], COLUMNS).repartition(3)


def made_up_conversations(rng, n, turns=8):
    """Conversations of few different turns, so that many repeat, with gaps and roles out of order."""
    rows = []
    for conv in range(n):
        for turn in sorted(rng.sample(range(12), rng.randint(1, turns))):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"])
            rows.append((conv, turn if turn else None, role, rng.choice(["Ka lo.", "Mi ten?", "ra su", " \n", None, "vel! \t", "é", "No."])))
    return rows


def in_order(rows):
    """Each conversation's turns as (turn, role, text)."""
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        found[conv].append((turn, role or "", text or ""))
    return {c: sorted(t, key=lambda r: (r[0] is not None, r[0] or 0)) for c, t in found.items()}


def plain_repair(turns):
    """The turns' faults and the first of the cheapest repairs, (cost, audit, lines), found by trying all edits."""
    faults, seen = [], set()
    for _, role, text in turns:
        kept = text.rstrip(SPACE)
        faults.append("b" if not kept else "d" if (role, text) in seen else "-" if kept[-1] in ".!?" else "t")
        seen.add((role, text))

    @cache
    def best(i, last, inserted):
        allowed = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        edits = []
        if inserted < 2:
            edits += [(5, "I", i, name, "", inserted + 1) for name in ("user", "assistant")]
        if i < len(turns):
            _, role, text = turns[i]
            edits.append((2, "D", i + 1, None, None, 0))
            if faults[i] not in "bd":
                late = 5 * (faults[i] == "t")
                edits += [(late, "K", i + 1, role, text, 0), *((1 + late, "R", i + 1, name, text, 0) for name in ("user", "assistant"))]
        found = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        for cost, letter, at, name, text, run in edits:
            if name is None or name[:1] in set(allowed):
                rest = best(at, last if name is None else name[0], run)
                found.append((cost + rest[0], letter + rest[1], rest[2] if name is None else (f"{name}:{text}", *rest[2])))
        return min(found, default=(10**9, "", ()))

    return faults, best(0, "", 0)


def test_repairs_match_trying_all_edits(spark):
    rows = made_up_conversations(random.Random(4), 120)
    rows += [(None, 3, "user", "Ka."), (None, None, "user", "Ka."), (500, 1, "user", "Ka."), (500, 1, "user", "Ka."), (501, 10**12, "assistant", "No."), (501, 10**12 + 2, "user", "Lo.")]
    turns = table(spark, rows)
    for block in (3, 4096):
        found = {r.conv_id: r for r in conversation_repair.repair_conversations(turns, block).collect()}
        assert set(found) == {r[0] for r in rows}
        for conv, own in in_order(rows).items():
            faults, (cost, audit, _) = plain_repair(own)
            numbers = {t for t, _, _ in own if t is not None}
            roles = [role[:1] or " " for _, role, _ in own]
            assert tuple(found[conv])[1:] == (
                max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in "bdt"),
                sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles)), cost, audit), own


def test_repaired_turns_and_digests(spark):
    rows = made_up_conversations(random.Random(6), 60)
    found = {r.conv_id: r for r in jobs.repair_conversations(table(spark, rows), table(spark, [*rows, (900, None, None, None)])).collect()}
    expected = {c: plain_repair(own)[1] for c, own in in_order(rows).items()} | {900: (0, "", ())}
    assert {c: (r.cost, r.audit, r.repaired_sha256) for c, r in found.items()} == {
        c: (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()) for c, (cost, audit, lines) in expected.items()}


def test_checkpoints_of_a_long_conversation():
    rng = random.Random(8)
    turns = [(i, rng.choice(["user", "assistant", "system"]), rng.choice([f"Ka {i}.", f"Lo {i}", " ", "No."])) for i in range(240)]
    faults, (cost, audit, _) = plain_repair(turns)
    assert conversation_repair.cheapest_edits("".join(role[0] + f for (_, role, _), f in zip(turns, faults, strict=True))) == (cost, audit)
    assert conversation_repair.cheapest_edits("") == (0, "")


def plain_trie(paths):
    """The trie's rows from all prefixes of all paths."""
    members, ends = defaultdict(set), defaultdict(list)
    for conv, path in paths.items():
        ends[path].append(conv)
        for d in range(len(path) + 1):
            members[path[:d]].add(conv)
    rows = []
    for node, own in members.items():
        under = [n for n in members if n[: len(node)] == node]
        children = lambda n: sum(len(c) == len(n) + 1 and c[: len(n)] == n for c in members)
        rows.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children(node), sum(not children(n) for n in under),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n), hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("task_turns", [7, 500_000])
def test_trie_matches_all_prefixes(spark, task_turns):
    rng = random.Random(9)
    rows = [(conv, turn, rng.choice(["user", None]), rng.choice(["Ka.", "é lo", None])) for conv in range(70) for turn in range(rng.randint(1, 5))]
    rows += [(conv, turn, "user", "Mi ten.") for conv in range(100, 130) for turn in range(3)]
    paths = {c: tuple(t[1:] for t in own) for c, own in in_order(rows).items()} | {200: (), 201: ()}
    conversations = table(spark, [*rows, (200, None, None, None), (201, None, None, None)])
    found = prefix_trie.prefix_trie(table(spark, rows), conversations.select("conv_id").distinct(), task_turns).collect()
    assert sorted(map(tuple, found), key=str) == plain_trie(paths)


def test_no_conversations(spark):
    none = table(spark, [(1, 1, "user", "Ka.")]).limit(0)
    assert conversation_repair.repair_conversations(none).collect() == []
    assert jobs.repair_conversations(none, none).collect() == []
    assert prefix_trie.prefix_trie(none).collect() == []
    only = prefix_trie.prefix_trie(table(spark, [(None, 1, "user", "Ka.")])).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in only) == [(None, 0, 1), (None, 1, 1)]


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    parts = ["ka", " lo", "  ", "\n", "\t\t", "don't", "é", "ж", "中文", " 12.5", "<|endoftext|>", "\u00a0", "\u2003x", "!?", "'ll", "\x1c", "\u0378", "😀"]
    texts = {i: "".join(rng.choices(parts, k=rng.randint(1, 40))) for i in range(300)} | {300: None, 301: "", 302: " ", 303: "ka lo " * 30_000, 304: "a" * 5000}
    rows = [(i, t, 1, "x") for i, t in texts.items()] + [(5, texts[5], 1, "x"), (5, "another ka", 1, "x"), (None, "ka", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n int, piece string").repartition(3)
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    expected = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t, *_ in rows]
    for common in (0, 40, 200_000):
        assert sorted(map(tuple, token_counts.token_counts(docs, jobs.default_tokenizer(), common).collect()), key=str) == sorted(expected, key=str)
    assert token_counts.token_counts(docs.limit(0), jobs.default_tokenizer()).collect() == []


def test_limit_of_a_context(spark, tmp_path):
    spark.createDataFrame([(1, " ka" * 512), (2, " ka" * 513)], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_tokens > 512, r.over_limit) for r in jobs.count_tokens(spark, str(tmp_path)).collect()}
    assert all(a == b for a, b in found.values())
