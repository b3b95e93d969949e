"""The trie of all conversations that begin alike, from neighbours in sorted order.

Conversations are sorted by their turns, so those that share a beginning stand
together.  Each batch of the sorted rows becomes a forest of its own: the edges
between neighbours, each as deep as their common beginning, are taken in
descending depth, and every union of two components opens or widens a branching
node.  A forest is then contracted to its first and last conversation, which is all
that a neighbouring forest can share nodes with; what both counted is
taken back, and equal nodes are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import arrow_schema, stored

_NODE = ("node string, parent string, depth long, n_convs long, conv_id long, n_children long, n_leaves long, "
         "every long, once long")
_BORDER = "task long, batch long, head array<string>, head_sizes array<long>, tail array<string>"
_NODE_COLUMNS, _BORDER_COLUMNS = ([c.split(" ")[0] for c in columns.split(", ")] for columns in (_NODE, _BORDER))


def _common(a: list, b: list) -> int:
    """How many turns two conversations have in common at their beginning."""
    for k, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return k
    return min(len(a), len(b))


def _names(turns: list[str], names: list[str], states: list, common: int) -> list[str]:
    """The node names along ``turns``, of which the first ``common`` are in ``names`` and ``states``."""
    del states[common + 1:]
    for turn in turns[common:]:
        states.append(states[-1].copy())
        states[-1].update(turn.encode())
    return names[:common + 1] + [s.hexdigest() for s in states[common + 1:]]


def _least(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def forest(ids: list[int | None], turns: list[list[str]], sizes: list[list[int]]) -> list[tuple]:
    """The trie's nodes for sorted conversations, as rows of ``_NODE``.

    ``every`` sums the turns' sizes below and at a node for each member, ``once`` for each node.
    """
    count = len(ids)
    shared = [_common(turns[i], turns[i + 1]) for i in range(count - 1)]
    states, names = [md5()], [[md5().hexdigest()]]
    for i in range(count):
        names.append(_names(turns[i], names[-1], states, shared[i - 1] if i else 0))
    del names[0]
    # A component is known by one member; its open node is the deepest that all members share so far.
    above, depth = list(range(count)), [len(t) for t in turns]
    convs, least, children, leaves, every, once = [1] * count, list(ids), *([0] * count for _ in range(4))
    nodes = []

    def find(i: int) -> int:
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    def close(c: int, size: int) -> None:
        every[c] += convs[c] * size
        once[c] += size
        leaves[c] = leaves[c] if children[c] else 1
        parent = names[c][depth[c] - 1] if depth[c] else None
        nodes.append((names[c][depth[c]], parent, depth[c], convs[c], least[c], children[c], leaves[c],
                      every[c], once[c]))

    def rise(c: int, to: int) -> None:
        while depth[c] > to:
            close(c, sizes[c][depth[c] - 1])
            depth[c], children[c] = depth[c] - 1, 1

    for i in sorted(range(count - 1), key=lambda i: -shared[i]):
        a, b = find(i), find(i + 1)
        rise(a, shared[i])
        rise(b, shared[i])
        above[b], least[a] = a, _least(least[a], least[b])
        for sums in (convs, children, leaves, every, once):
            sums[a] += sums[b]
    rise(find(0), 0)
    close(find(0), 0)
    return nodes


def _rows(rows: list[tuple], columns: list[str], schema: pa.Schema) -> pa.RecordBatch:
    """Rows of ``columns`` as a batch of ``schema``, whose other columns are null."""
    given = dict(zip(columns, zip(*rows)))
    return pa.RecordBatch.from_arrays(
        [pa.array(given[f.name], f.type) if f.name in given else pa.nulls(len(rows), f.type) for f in schema],
        schema=schema)


def _forests(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for k, batch in enumerate(b for b in batches if b.num_rows):
            ids, turns, sizes = (batch.column(name).to_pylist() for name in ("conv_id", "turns", "sizes"))
            yield _rows(forest(ids, turns, sizes), _NODE_COLUMNS, schema)
            yield _rows([(task, k, turns[0], sizes[0], turns[-1])], _BORDER_COLUMNS, schema)
    return run


def _counted_twice(schema: pa.Schema):
    """What to add to the nodes that the ``tail`` of a forest shares with the ``head`` of the next."""
    def rows_of(tail: list[str], head: list[str], sizes: list[int]) -> Iterator[tuple]:
        common, once = _common(tail, head), 0
        names = _names(head[:common], [md5().hexdigest()], [md5()], 0)
        for d in range(common, -1, -1):
            once += sizes[d - 1] if d else 0
            yield (names[d], names[d - 1] if d else None, d, 0, None, -(d < common), -(len(tail) == common), 0, -once)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(*(batch.column(c).to_pylist() for c in ("tail", "head", "head_sizes")))
            if rows := [row for pair in pairs for row in rows_of(*pair)]:
                yield _rows(rows, _NODE_COLUMNS, schema)
    return run


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of conversations, and the node at which each conversation ends.

    ``turns`` has ``conv_id`` long, ``turn``, ``role, text``; null roles and texts
    are empty.  Turns are taken by ``turn``, nulls first; of those with the same
    number the order is fixed by their content, and repeated rows are repeated turns.
    ``conversations`` may list further conv_ids, which have no turns.  Rows without
    a conv_id form one conversation, which is counted but never names a node.

    The first table has a row for each distinct beginning: ``node`` (its name),
    ``parent``, ``depth`` in turns, ``conv_id`` (the smallest that begins so),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_bytes``: the text
    that need not be processed again if every turn in the subtree is kept for
    all its conversations.  The second has ``conv_id, node``.  Without
    conversations both are empty.  Other columns are ignored.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.select(F.col("conv_id").cast("long"), F.struct(
        "turn", F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary")).alias("said"),
        F.octet_length(text).cast("long").alias("size")).alias("t"))
    if conversations is not None:
        said = said.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ordered = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    ordered = stored(ordered.select("conv_id", F.col("t.said").alias("turns"), F.col("t.size").alias("sizes")),
                     "conversations")

    both = f"{_NODE}, {_BORDER}"
    parts = stored(ordered.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
                   .mapInArrow(_forests(arrow_schema(both)), both), "forests")
    # One row for each batch: its number and that of the next one.
    place = F.struct("task", "batch")
    borders = parts.where("task is not null").select(place.alias("place"), "head", "head_sizes", "tail")
    following = borders.select("place", F.lead("place").over(Window.orderBy("place")).alias("next"))
    pairs = (borders.select("place", "tail").join(following, "place")
             .join(borders.select(F.col("place").alias("next"), "head", "head_sizes"), "next")
             .select("tail", "head", "head_sizes"))
    own = parts.where("task is null").select(_NODE_COLUMNS)
    sums = ("n_convs", "n_children", "n_leaves", "every", "once")
    twice = pairs.mapInArrow(_counted_twice(arrow_schema(_NODE)), _NODE)
    nodes = (own.unionByName(twice).groupBy("node", "parent", "depth")
             .agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in sums)))
    nodes = stored(nodes.withColumn("saved_bytes", F.col("every") - F.col("once")).drop("every", "once"), "nodes")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"),
                                                   F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "parent", "left"),
            ordered.select("conv_id", F.md5(F.array_join("turns", "").cast("binary")).alias("node")))
