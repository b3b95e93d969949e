"""Approximate nearest neighbours by inner product over learned partitions.

A neighbour graph of a sample is split into balanced parts that cut few edges.
A small network learns in which parts a vector's neighbours are, assigns every
vector of the table to its most probable part, and sends each query to several
of them, where it is compared exactly.  How many is measured on vectors that the
network has not seen: few if the data has clusters, most parts if it has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import sample, stored

# The parts are learned from at most this many vectors, chosen by a hash; every
# vector is indexed.
SAMPLE_ROWS, LINKS, LEVELS = 8_000, 20, 5
HIDDEN, EPOCHS, BATCH = 64, 40, 256
RECALL = 0.94  # share of neighbours that the searched parts have to hold
BLOCK_ROWS = 16_384  # vectors, or queries, that are compared at a time


def _graph(x: np.ndarray) -> np.ndarray:
    """The rows with the largest inner product to each row of a sample."""
    many = min(LINKS, len(x) - 1)
    out = np.empty((len(x), many), np.int64)
    for a in range(0, len(x), 1000):
        near = x[a:a + 1000] @ x.T
        near[np.arange(len(near)), np.arange(a, a + len(near))] = -np.inf
        out[a:a + 1000] = np.argpartition(near, -many, axis=1)[:, -many:]
    return out


def balanced_parts(links: np.ndarray, levels: int = LEVELS) -> np.ndarray:
    """Halve a graph ``levels`` times along its slowest mode, so that few links are cut."""
    part = np.zeros(len(links), np.int64)
    noise = np.random.default_rng(7)
    source = np.repeat(np.arange(len(links)), links.shape[1])
    a, b = np.concatenate((source, links.ravel())), np.concatenate((links.ravel(), source))
    for _ in range(levels):
        inside = part[a] == part[b]
        u, v = a[inside], b[inside]
        degree = np.bincount(u, minlength=len(links)) + 1
        groups, sizes = part.max() + 1, np.maximum(np.bincount(part), 1)
        value = noise.standard_normal(len(links))
        for _ in range(60):
            value = (np.bincount(u, value[v], len(links)) + value) / degree
            value -= (np.bincount(part, value, groups) / sizes)[part]
            value /= np.sqrt(np.bincount(part, value**2, groups) / sizes)[part] + 1e-12
        order = np.lexsort((value, part))
        place = np.empty(len(links), np.int64)
        place[order] = np.arange(len(links)) - np.concatenate(([0], np.cumsum(sizes)[:-1]))[part[order]]
        part = 2 * part + (2 * place >= sizes[part])
    return part


@dataclass
class Router:
    """A network with one hidden layer that scores the parts of a vector."""

    first: np.ndarray
    second: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return np.append(np.maximum(np.append(x, np.ones((len(x), 1)), 1) @ self.first, 0),
                         np.ones((len(x), 1)), 1) @ self.second


def learn_router(x: np.ndarray, parts: int = 2**LEVELS) -> Router:
    """Fit the network by Adam to the shares of the parts among the neighbours of each row of ``x``."""
    noise = np.random.default_rng(11)
    weights = [noise.standard_normal((x.shape[1] + 1, HIDDEN)) * (2 / (x.shape[1] + 1))**0.5,
               noise.standard_normal((HIDDEN + 1, parts)) * 0.05]
    if len(x) < 2:
        return Router(*weights)
    links = _graph(x)
    target = np.eye(parts)[balanced_parts(links)[links]].mean(1)
    scale = 1 / (x.std() + 1e-12)
    inputs = np.append(x * scale, np.ones((len(x), 1)), 1)
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(EPOCHS):
        order = noise.permutation(len(x))
        for at in np.array_split(order, -(-len(x) // BATCH)):
            hidden = np.append(np.maximum(inputs[at] @ weights[0], 0), np.ones((len(at), 1)), 1)
            out = hidden @ weights[1]
            out = np.exp(out - out.max(1, keepdims=True))
            out /= out.sum(1, keepdims=True)
            out -= target[at]
            back = (out @ weights[1][:-1].T) * (hidden[:, :-1] > 0)
            step += 1
            for k, slope in enumerate((inputs[at].T @ back / len(at), hidden.T @ out / len(at))):
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope**2
                weights[k] -= 0.003 * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    weights[0][:-1] *= scale
    return Router(*weights)


def parts_to_search(router: Router, known: np.ndarray, held: np.ndarray, k: int, recall: float) -> int:
    """How many parts hold the share ``recall`` of the ``k`` nearest ``known`` rows of the rows ``held``."""
    if len(known) <= k or not len(held):
        return router.second.shape[1]
    near = np.argpartition(held @ known.T, -k, axis=1)[:, -k:]
    place = np.argsort(np.argsort(-router(held), axis=1), axis=1)
    places = np.take_along_axis(place, router(known).argmax(1)[near], axis=1)
    return 1 + int(np.quantile(places, recall, method="higher"))


def _routed(vectors: DataFrame, router: Router, probes: int) -> DataFrame:
    """Add ``parts``, the most probable first."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            best = np.argsort(-router(np.stack(frame["vector"])), axis=1, kind="stable")[:, :probes]
            yield frame.assign(parts=list(best))

    return vectors.mapInPandas(run, "vec_id long, vector array<double>, parts array<int>")


def _nearest(k: int):
    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(vectors):
            ids = vectors["vec_id"].to_numpy()
            table = np.stack(vectors["vector"])
            for a in range(0, len(queries), 256):
                some = queries.iloc[a:a + 256]
                scores = np.stack(some["vector"]) @ table.T
                scores[some["vec_id"].to_numpy()[:, None] == ids] = -np.inf
                least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                for query, row, edge in zip(some["vec_id"], scores, least):
                    at = np.flatnonzero((row >= edge) & (row > -np.inf))  # ties at the edge too
                    at = at[np.lexsort((ids[at], -row[at]))][:k]
                    out.append(pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": row[at]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return run


def _search(queries: DataFrame, indexed: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query's parts.  Large parts are compared in blocks on both sides."""
    rows = max(indexed.groupBy(F.col("parts")[0]).count().agg(F.max("count")).first()[0] or 0, 1)
    asked = max(queries.select(F.explode("parts").alias("part")).groupBy("part").count()
                .agg(F.max("count")).first()[0] or 0, 1)
    row_blocks, query_blocks = -(-rows // BLOCK_ROWS), -(-asked // BLOCK_ROWS)

    def dealt(df: DataFrame, own: int, other: int, own_name: str, other_name: str) -> DataFrame:
        return (df.withColumn(own_name, F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int"))
                .withColumn(other_name, F.explode(F.sequence(F.lit(0), F.lit(other - 1)))))

    keys = ["part", "rows", "asked"]
    left = dealt(queries.select("vec_id", "vector", F.explode("parts").alias("part")),
                 query_blocks, row_blocks, "asked", "rows")
    right = dealt(indexed.select("vec_id", "vector", F.col("parts")[0].alias("part")),
                  row_blocks, query_blocks, "rows", "asked")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        _nearest(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def nearest(embeddings: DataFrame, queries: str, k: int = 20, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query.

    ``embeddings`` has ``vec_id`` and ``embedding``; ``queries`` is a condition on
    ``vec_id`` that picks them.  Nearest is the largest inner product, computed
    in double precision, ties going to the smaller vec_id.  About the share
    ``recall`` of the true neighbours is found.  A query is never its
    own neighbour.  It gets every other vector if there are no more than ``k``.
    Rows take no part if vec_id is null, if the vector is null, zero or has a null
    or non-finite component, or if its length is not the most common one.  Rows
    that repeat a vec_id count once.  Other columns are ignored.
    """
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    usable = (embeddings.where("vec_id is not null and embedding is not null").where(finite)
              .where("exists(embedding, x -> x <> 0)")
              .select("vec_id", F.col("embedding").cast("array<double>").alias("vector")))
    common = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("vector") == (common["n"] if common else 0)).dropDuplicates(["vec_id"])
    some = sample(usable, "vec_id", SAMPLE_ROWS).toPandas()
    x = np.stack(some["vector"]) if len(some) else np.zeros((0, 1))
    held, known = x[:len(x) // 8], x[len(x) // 8:]
    router = learn_router(known)
    probes = parts_to_search(router, known, held, k, recall)
    indexed = stored(_routed(usable, router, 2**LEVELS), "indexed")
    total = indexed.count()
    asked = indexed.where(queries)
    found = stored(_search(asked.withColumn("parts", F.slice("parts", 1, probes)), indexed, k), "found")
    # Queries whose parts hold too few vectors are answered from all parts.
    enough = found.groupBy("query_id").count().where(F.col("count") >= min(k, total - 1))
    short = stored(asked.join(enough.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti"), "short")
    if not short.isEmpty():
        found = (found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti")
                 .unionByName(_search(short, indexed, k)))
    return found.select("query_id", "rank", "vec_id", "score")
