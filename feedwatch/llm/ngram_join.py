"""Self-join of documents on the Jaccard similarity of their word shingles.

Documents with equal shingle sets count as one node.  Nodes that agree on
min-hashes or shingles are compared with a central node of their kind, which ties large
families of near copies together in linear work.  Nodes of one family that are
not near what most of it has can only be similar if they differ from that in the
same shingles, so within a family only such changes are searched.  The resulting groups form a
token-group matrix: each group's union of shingles.  A document can only be
similar to a member of another group if enough of its own shingles lie in that
group's union, so only such groups are opened and their members compared
exactly.  The result is the complete similarity graph's components; hashing
decides how fast it is found, never what is found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import components
from .tables import if_small, map_texts, stored, stored_meanwhile
from .words import mixed, shingle_sets

MIN_HASHES = 24
# Shingles that repeat often come last in every prefix.  The list only orders
# them, so its length changes speed and never the result.
FREQUENT_SHINGLES = 1 << 18
# Prefixes are longer than needed for one shared shingle, so that one more has
# to be shared for each so many shingles of a document.
EXTRA_EVERY = 32
# In families of fewer nodes, changes are not told apart: the general search has few pairs there.
LEAST_FAMILY = 20
_NO_ID = -2**63  # stands for a missing doc_id in joins


def _node(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    total = shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mixed(np.array([total], np.uint64)).view(np.int64)[0])


def _signatures(n: int):
    def make():
        factors = mixed(np.arange(1, MIN_HASHES + 1, dtype=np.uint64)) | np.uint64(1)

        def apply(chunk: pa.RecordBatch) -> dict:
            sets = shingle_sets(chunk.column("text"), n)
            hashes = [np.zeros(0, np.int64)] * len(sets)
            full = [i for i, s in enumerate(sets) if len(s)]
            if full:
                every = np.concatenate([sets[i] for i in full])
                begins = np.cumsum([0] + [len(sets[i]) for i in full[:-1]])
                rows = np.stack([np.minimum.reduceat(mixed(every * f), begins) for f in factors], 1)
                for i, row in zip(full, rows.view(np.int64)):
                    hashes[i] = row
            return {"doc_id": chunk.column("doc_id"), "n_shingles": [len(s) for s in sets],
                    "node": [_node(s) for s in sets], "hashes": hashes}
        return apply
    return make


def _repeated_shingles(n: int):
    def apply(chunk: pa.RecordBatch) -> dict:
        values, counts = np.unique(np.concatenate(shingle_sets(chunk.column("text"), n)),
                                   return_counts=True)
        often = counts > 3
        return {"token": values[often].view(np.int64), "times": counts[often]}
    return lambda: apply


def _prefixes(n: int, percent: int, frequent: np.ndarray, order: np.ndarray):
    """``frequent``: sorted shingles that come last, in the order given beside them."""
    def apply(chunk: pa.RecordBatch) -> dict:
        nodes, sizes, prefixes = [], [], []
        for s in shingle_sets(chunk.column("text"), n):
            size = len(s)
            length = min(size, size - -(-percent * size // 100) + 1 + size // EXTRA_EVERY)
            if size and len(frequent):
                at = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
                late = np.where(frequent[at] == s, order[at] + 1, 0)
                s = s[np.argsort(late, kind="stable")] if late.any() else s
            nodes.append(_node(s))
            sizes.append(size)
            prefixes.append(s[:length].view(np.int64))
        return {"node": nodes, "size": sizes, "tokens": prefixes}
    return lambda: apply


def _sets(n: int):
    def apply(chunk: pa.RecordBatch) -> dict:
        sets = shingle_sets(chunk.column("text"), n)
        return {"node": [_node(s) for s in sets], "tokens": [s.view(np.int64) for s in sets]}
    return lambda: apply


def _compared(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, n: int) -> DataFrame:
    """The node pairs ``a, b`` with the sizes of their whole shingle sets and what they have in ``common``."""
    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    with stored_meanwhile(_whole_sets(wanted, texts, nodes, n), "sets") as sets:
        return stored(pairs.join(sets.select(F.col("node").alias("a"), F.col("tokens").alias("x")), "a")
                      .join(sets.select(F.col("node").alias("b"), F.col("tokens").alias("y")), "b")
                      .select("a", "b", F.size("x").alias("size_a"), F.size("y").alias("size_b"),
                              F.size(F.array_intersect("x", "y")).alias("common")), "compared")


def _whole_sets(wanted: DataFrame, texts: DataFrame, nodes: DataFrame, n: int) -> DataFrame:
    """``node, tokens``: all shingles of the ``wanted`` nodes."""
    wanted = stored(wanted.join(nodes, "node").select("node", "first_id"), "wanted")
    some = texts.join(if_small(wanted.select(F.col("first_id").alias("doc_id")).distinct()),
                      "doc_id", "left_semi")
    return (map_texts(some, _sets(n), "node long, tokens array<long>")
            .join(if_small(wanted.select("node")), "node", "left_semi").dropDuplicates(["node"]))


def _enough(common, size_a, size_b, percent: int):
    """Whether sets with so much in common are similar enough."""
    return (100 + percent) * common >= percent * (size_a + size_b)


def _linked(compared: DataFrame, percent: int) -> DataFrame:
    return compared.where(_enough(F.col("common"), F.col("size_a"), F.col("size_b"), percent)).select("a", "b")


def _families(compared: DataFrame, texts: DataFrame, nodes: DataFrame, n: int, percent: int) -> DataFrame:
    """``node, centre, size, changes, far``: the nodes of each large family around one centre.

    That is the central node that most others were compared with, so copies of one
    text nearly always have the same.  The family's core is the set of shingles that more
    than half of its nodes have, and ``changes`` are those that only one of node and core has.
    Two nodes are similar exactly if the sum of their ``far`` is at most
    2 * (100 + ``percent``) for each change they have in common.
    """
    every = compared.select("a", "b").union(compared.select(F.col("b").alias("a"), "b")).distinct()
    many = every.groupBy("b").agg(F.count("*").alias("many"))
    members = stored(every.join(many, "b").groupBy(F.col("a").alias("node"))
                     .agg(F.max(F.struct("many", "b")).alias("best")).where(F.col("best.many") >= LEAST_FAMILY)
                     .select("node", F.col("best.b").alias("centre")), "families")
    with stored_meanwhile(_whole_sets(members.select("node"), texts, nodes, n), "sets") as sets:
        whole = members.join(sets, "node")
        core = (whole.select("centre", F.explode("tokens").alias("token"))
                .groupBy("centre", "token").agg(F.count("*").alias("many"))
                .join(members.groupBy("centre").agg(F.count("*").alias("all")), "centre").where("2 * many > all")
                .groupBy("centre").agg(F.collect_list("token").alias("core")))
        core = if_small(stored(core, "cores"), "core")
        changes = F.when(F.col("core").isNull(), F.col("tokens")).otherwise(
            F.concat(F.array_except("tokens", "core"), F.array_except("core", "tokens")))
        far = (100 + percent) * F.size("changes").cast("long") - (100 - percent) * F.col("size")
        return stored(whole.join(core, "centre", "left")
                      .select("node", "centre", F.size("tokens").alias("size"), changes.alias("changes"))
                      .withColumn("far", far), "changes")


def _nearest(families: DataFrame) -> DataFrame:
    """``centre, nearest, nearest_node``: the node of each family that is nearest to its core, and how ``far`` it is."""
    least = families.groupBy("centre").agg(F.min(F.struct("far", "node")).alias("least"))
    return if_small(stored(least.select("centre", F.col("least.far").alias("nearest"),
                                        F.col("least.node").alias("nearest_node")), "nearest"))


def _links_to_nearest(families: DataFrame, nearest: DataFrame) -> DataFrame:
    """Links between each family's nearest node and those similar to it whatever their changes are."""
    return (families.join(nearest, "centre").where("far + nearest <= 0 and node <> nearest_node")
            .select(F.col("node").alias("a"), F.col("nearest_node").alias("b")))


def _pairs_by_changes(families: DataFrame, nearest: DataFrame, grouped: DataFrame, percent: int) -> DataFrame:
    """Pairs of one family and different groups that may have enough changes in common.

    A node's changes are in order, those of the fewest nodes first, and ``left`` counts them from each one on.
    The first that similar nodes share has enough left in both, so the frequent ones at the end are not searched.
    Nodes linked to the nearest one are in its group and only looked for by others.
    """
    each = 2 * (100 + percent)
    rows = (families.join(nearest, "centre").join(grouped, "node", "left")
            .select("centre", "nearest", "node", "far", F.coalesce("root", "node").alias("own"),
                    (percent * F.size("changes") - (100 - percent) * F.col("size")).alias("beyond"),
                    F.explode("changes").alias("token")))
    across = (rows.groupBy("centre", "token")
              .agg(F.min("own").alias("low"), F.max("own").alias("high"), F.count("*").alias("many"))
              .where("low <> high").select("centre", "token", "many"))
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("many"), "token"))
    rows = stored(rows.join(across, ["centre", "token"]).withColumn("left", place)
                  .where(F.col("beyond") <= percent * F.col("left")).drop("many", "beyond"), "shared-changes")
    outer = rows.where("far + nearest > 0").where(F.col("far") + F.col("nearest") <= each * F.col("left"))
    others = (rows.where(F.col("far") + F.abs("nearest") <= each * F.col("left"))
              .select("centre", "token", *(F.col(c).alias(f"other_{c}") for c in ("node", "far", "own", "left"))))
    left, apart = F.least("left", "other_left"), F.col("far") + F.col("other_far")
    return (outer.join(others, ["centre", "token"])
            .where("own <> other_own and (node < other_node or other_far + nearest <= 0)").where(apart <= each * left)
            .groupBy("node", "other_node", apart.alias("apart"))
            .agg((F.count("*") - 1 + F.min(left)).alias("most")).where(F.col("apart") <= each * F.col("most"))
            .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")))


def _central_pairs(members: DataFrame) -> DataFrame:
    """Pair each node with the most typical node among those that share a key with it.

    ``members`` has ``node, keys, key, least``: one of a node's ``keys`` keys.
    A pair needs ``least`` common keys.  Typical is the node whose keys the most
    nodes have on average: of many edited copies,
    the text they were made from.  There are at most as many pairs as members.
    """
    shared = members.groupBy("key").agg(F.count("*").alias("many")).where("many > 1")
    crowds = stored(members.join(shared, "key"), "crowds")
    weight = crowds.groupBy("node").agg((F.sum("many") / F.first("keys")).alias("weight"))
    centre = (crowds.join(weight, "node").groupBy("key")
              .agg(F.max(F.struct("weight", "node")).alias("centre")))
    return (crowds.join(centre, "key")
            .select(F.col("node").alias("a"), F.col("centre.node").alias("b"), "least").where("a <> b")
            .groupBy("a", "b", "least").agg(F.count("*").alias("agree"))
            .where("agree >= least").select("a", "b"))


def _tokens_across(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("token").agg(F.min("own").alias("low"), F.max("own").alias("high"))
            .where("low <> high").select("token"))


def _shared_prefixes(texts: DataFrame, grouped: DataFrame, n: int, percent: int) -> DataFrame:
    """``node, size, length, least, own, token, at, early``: prefix shingles that more than one group has.

    ``own`` is the node's group, ``length`` its whole prefix's and ``at`` the shingle's place in it.  Similar
    nodes have ``least`` of these shingles in common, and those are ``early``
    in the smaller node: a partner of at least its own size shares more of it.
    """
    often = (map_texts(texts, _repeated_shingles(n), "token long, times long")
             .groupBy("token").agg(F.sum("times").alias("times"))
             .orderBy(F.desc("times"), "token").limit(FREQUENT_SHINGLES).toPandas())
    frequent = often["token"].to_numpy().astype(np.int64).view(np.uint64)
    by_value = np.argsort(frequent)
    order = (len(frequent) - by_value).astype(np.int64)  # the most frequent last
    cut = (map_texts(texts, _prefixes(n, percent, frequent[by_value], order),
                     "node long, size int, tokens array<long>")
           .where("node is not null").dropDuplicates(["node"]))
    overlap = F.ceil(F.col("size") * (2 * percent) / (100 + percent))
    first = F.col("size") - overlap + 1 + F.floor(F.col("size") / EXTRA_EVERY)
    least = 1 + F.floor(F.ceil(F.col("size") * percent / 100) / EXTRA_EVERY)
    with stored_meanwhile(cut, "prefixes") as prefixes:
        rows = (prefixes.select("node", first.alias("first"), F.posexplode("tokens").alias("at", "token"))
                .select("node", "token", "at", (F.col("at") < F.col("first")).alias("early")))
        repeated = rows.groupBy("token").agg(F.count("*").alias("many")).where("many > 1").select("token")
        sizes = prefixes.select("node", "size", F.size("tokens").alias("length"), least.alias("least"))
        rows = stored(rows.join(repeated, "token").join(sizes, "node").join(grouped, "node", "left")
                      .select("node", "size", "length", "least", F.coalesce("root", "node").alias("own"),
                              "token", "at", "early"), "repeated-shingles")
    return stored(rows.join(_tokens_across(rows), "token").select(rows.columns), "matrix")


def _pairs_across(rows: DataFrame, grouped: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes of different groups that the token-group matrix does not rule out.

    Pairs of one family are left to ``_pairs_by_changes``.

    Similar nodes share the first ``least`` of their common shingles within their
    prefixes.  Whatever comes before these in a node and is in no other group's
    prefix cannot be common, so the rest of the node (``most``) bounds its
    overlap.  A group keeps the best bound and the smallest size of the members
    behind each entry of its union.  A node looks for members no larger than
    itself, so the union needs only their early shingles.
    """
    rows = (rows.drop("own").join(grouped, "node", "left")
            .withColumn("own", F.coalesce("root", "node")).drop("root"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("at"))
    rest = F.when(F.col("place") == F.col("least"), F.expr("size - at + least - 1"))
    rows = stored(rows.join(_tokens_across(rows), "token").withColumn("place", place)
                  .withColumn("most", F.max(rest).over(Window.partitionBy("node"))).drop("place")
                  .where(100 * F.col("most") >= percent * F.col("size"))
                  .join(families.select("node", "centre"), "node", "left"), "matrix")

    def possible(prefix):
        most, size, centre = (F.col(f"{prefix}_{c}") for c in ("most", "size", "centre"))
        return ((size <= F.col("size")) & _enough(F.least("most", most), F.col("size"), size, percent)
                & ~F.coalesce(F.col("centre") == centre, F.lit(False)))

    early = rows.where("early")
    matrix = early.groupBy("token", F.col("own").alias("group"), F.col("centre").alias("groups_centre")).agg(
        F.max("most").alias("groups_most"), F.min("size").alias("groups_size"))
    opened = (rows.join(matrix, "token").where("own <> group").where(possible("groups"))
              .groupBy("node", "size", "most", "least", "centre", "group")
              .agg(F.collect_set(F.struct("token", "at")).alias("tokens"))
              .where(F.size("tokens") >= F.col("least")))
    opened = stored(opened, "opened").select("*", F.inline("tokens")).drop("tokens")
    members = early.select("token", F.col("own").alias("group"), F.col("node").alias("member"),
                          *(F.col(c).alias(f"members_{c}") for c in ("size", "most", "centre", "at")))
    # After the last shared shingle of the prefixes, all that is left may be common.
    bound = F.col("hits") + F.least(F.expr("size - last - 1"), F.expr("members_size - members_last - 1"))
    return (opened.join(members, ["token", "group"])
            .where(possible("members"))
            .groupBy("node", "member", "least", "size", "members_size")
            .agg(F.count("*").alias("hits"), F.max("at").alias("last"), F.max("members_at").alias("members_last"))
            .where((F.col("hits") >= F.col("least")) & _enough(bound, F.col("size"), F.col("members_size"), percent))
            .select(F.least("node", "member").alias("a"), F.greatest("node", "member").alias("b"))
            .distinct())


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id`` long, ``text``).

    Words are runs of bytes other than white space, with A-Z lower-cased.  Two
    documents are linked if their sets of ``n``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest
    doc_id that links lead to.  A text of fewer than ``n`` words is one
    shingle.  A null, empty or blank text has no shingles and stands alone.
    Repeated rows and equal texts share a component; rows without a doc_id
    join one but never name it.  Other columns are ignored.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "text")
    marked = stored(map_texts(texts, _signatures(n),
                              "doc_id long, n_shingles long, node long, hashes array<long>"), "marks")
    nodes = (marked.where("node is not null").groupBy("node")
             .agg(F.min("doc_id").alias("first_id"), F.first("hashes").alias("hashes"),
                  F.min(F.nullif("doc_id", F.lit(_NO_ID))).alias("named")))
    nodes = stored(nodes, "nodes")
    hashes = nodes.select("node", F.lit(MIN_HASHES).alias("keys"),
                          F.explode("hashes").alias("key"), F.lit(MIN_HASHES // 2).alias("least"))
    first = _compared(_central_pairs(hashes), texts, nodes, n)
    rows = _shared_prefixes(texts, stored(components(_linked(first, percent)), "groups"), n, percent)
    keys = rows.select("node", F.col("length").alias("keys"), F.col("token").alias("key"), "least")
    central = first.union(_compared(_central_pairs(keys), texts, nodes, n)).distinct()
    families = _families(central, texts, nodes, n, percent)
    nearest = _nearest(families)
    near = _linked(central, percent).union(_links_to_nearest(families, nearest))
    groups = stored(components(near), "groups")
    pairs = (_pairs_across(rows, groups, families, percent)
             .union(_pairs_by_changes(families, nearest, groups, percent)).distinct())
    rest = _linked(_compared(pairs, texts, nodes, n), percent)
    final = stored(components(near.union(rest)), "components")
    named = (nodes.join(final, "node", "left")
             .select("node", F.coalesce("root", "node").alias("root"), "named"))
    label = named.groupBy("root").agg(F.min("named").alias("component_id"))
    labels = named.join(label, "root").select("node", "component_id")
    own = F.nullif("doc_id", F.lit(_NO_ID))
    return marked.join(labels, "node", "left").select(
        own.alias("doc_id"), "n_shingles", F.coalesce("component_id", own).alias("component_id"))
