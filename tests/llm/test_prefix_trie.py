"""The conversation trie against one built from every prefix."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from feedwatch.llm import prefix_trie, queries


def _all_prefixes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    rows = set()
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(path))))
        rows.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children), len(leaves),
                  saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("rows_in_a_forest", ["1", "7", "1000"])
def test_nodes_match_all_prefixes(spark, rows_in_a_forest):
    # Made-up turns of few kinds, so that many conversations begin alike.
    rng = random.Random(int(rows_in_a_forest))
    conversations = {i: [(rng.choice("ua"), rng.choice(["", "é", "yes", "no: u"])) for _ in range(rng.randint(0, 5))]
                     for i in range(120)}
    conversations |= {i: [("u", "hello")] * (3 + i % 2) for i in range(120, 160)}
    rows = [(i, None if k == 0 else k, role, text or None, "x") for i, t in conversations.items()
            for k, (role, text) in enumerate(t)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string").repartition(3)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_in_a_forest)
    try:
        got = queries.shared_beginnings(turns, spark.range(160).withColumnRenamed("id", "conv_id")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    want = _all_prefixes(conversations)
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


def test_odd_rows(spark):
    columns = "conv_id long, turn int, role string, text string"
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([], columns))
    assert nodes.collect() == [] and ends.collect() == []
    rows = [(None, 1, "u", "a"), (4, 1, "u", "a"), (4, 1, "u", "a"), (2, None, None, None)]
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame(rows, columns))
    got = sorted((r.depth, r.n_convs, r.conv_id, r.n_leaves) for r in nodes.collect())
    assert got == [(0, 3, 2, 2), (1, 1, 2, 1), (1, 2, 4, 1), (2, 1, 4, 1)]
    assert {r.conv_id for r in ends.collect()} == {None, 2, 4}
