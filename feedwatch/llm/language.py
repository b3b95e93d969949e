"""Language identification with interpolated Kneser-Ney character models.

Each language's model predicts a character from the three before it.  Its
counts come from every training text, and Spark turns all of them into
probabilities.  All languages share tables of character runs, with the finished
probability for each language beside them, so one search serves all models.
The tables lie in files of bounded size in the shared folder, and tasks read the
files they need.  A text gets the language whose model needs the fewest bits per
character.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .tables import map_texts, stored

ORDER = 4
# Numbers in one file of a model (about), and files that a Python worker keeps in
# memory.  A larger model has more files; it never loses runs.
FILE_VALUES, KEPT_FILES = 1 << 21, 16
# Rejection is calibrated for languages with so many labelled texts, to accept this share of
# them; their fits are counted in so many steps per nat.
LEAST_TEXTS, ACCEPTED_SHARE, STEPS = 200, 0.995, 1_000
UNKNOWN = "und"
_SPACE = 32
_UNUSED, _UNUSED_MANY = 0xD800, 0x2100  # surrogates and private use


@cache
def _symbols() -> tuple[np.ndarray, np.ndarray]:
    """Letters in lower case, marks, and a space for anything else; 0 marks the gap between texts.

    Letters beyond the basic plane share the symbols that no letter of it uses.
    The second table tells which characters are marks, such as vowel signs.
    """
    table, marks = np.full(0x110000, _SPACE, np.uint64), np.zeros(0x110000, bool)
    for i in range(len(table)):
        char = chr(i)
        if char.isalpha():
            lower = ord(char.lower()[0])
            table[i] = lower if lower < 1 << 16 else _UNUSED + lower % _UNUSED_MANY
        elif unicodedata.category(char)[0] == "M":
            table[i], marks[i] = i if i < 1 << 16 else _UNUSED + i % _UNUSED_MANY, True
    table[0] = 0
    return table, marks


def _runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The last four symbols at each position of all texts, packed in 64 bits, and their rows.

    Marks belong to the letter before them.  Digits, emoji, white space and marks without a letter count as one space.
    """
    gap = "\0" * (ORDER - 1)
    joined = gap + gap.join((t or "").replace("\0", " ") for t in texts) + gap
    chars = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    table, marks = _symbols()
    symbols, mark = table[chars], marks[chars]
    bearer = symbols[np.maximum.accumulate(np.where(mark, 0, np.arange(len(chars))))]
    symbols[mark & ((bearer == _SPACE) | (bearer == 0))] = _SPACE
    lengths = np.array([len(t or "") + ORDER - 1 for t in texts])
    rows = np.concatenate((np.zeros(ORDER - 1, np.int64), np.repeat(np.arange(len(texts)), lengths)))
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] != _SPACE) | (symbols[:-1] != _SPACE)
    symbols, rows = symbols[keep], rows[keep]
    codes = symbols.copy()
    for back in range(1, ORDER):
        codes[back:] |= symbols[:-back] << np.uint64(16 * back)
    real = symbols != 0
    return codes[real], rows[real]


def _counted(chunk: pa.RecordBatch) -> dict:
    langs, texts = chunk.column("lang").to_pylist(), chunk.column("text").to_pylist()
    out: dict[str, list] = {"lang": [], "run": [], "times": []}
    for lang in sorted(set(langs)):
        runs, times = np.unique(_runs([t for t, x in zip(texts, langs) if x == lang])[0], return_counts=True)
        out["lang"] += [lang] * len(runs)
        out["run"] += runs.view(np.int64).tolist()
        out["times"] += times.tolist()
    return out


@lru_cache(KEPT_FILES)
def _loaded(folder: str, file: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys of one file and a row of values for each."""
    store, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/file={file}"
    if store.get_file_info(path).type == fs.FileType.NotFound:  # no key belongs there
        return np.zeros(0, np.int64), np.zeros((0, 1), np.float32)
    table = pq.read_table(path, columns=["key", "values"], filesystem=store, partitioning=None).sort_by("key")
    return table["key"].to_numpy(), pc.list_flatten(table["values"]).to_numpy().reshape(table.num_rows, -1)


@dataclass
class Table:
    """Values for each language by run of characters, dealt over files by the run's remainder."""

    folder: str
    files: int

    def find(self, codes: np.ndarray, languages: int) -> tuple[np.ndarray, np.ndarray]:
        """A row of values for each code, ones if it has none, and whether it has."""
        keys = codes.view(np.int64)
        out, found = np.ones((len(keys), languages)), np.zeros(len(keys), bool)
        file = keys % self.files
        for i in np.unique(file).tolist():
            at = np.flatnonzero(file == i)
            known, values = _loaded(self.folder, i)
            if len(known):
                where = np.minimum(np.searchsorted(known, keys[at]), len(known) - 1)
                same = known[where] == keys[at]
                out[at[same]], found[at[same]] = values[where[same]], True
        return out, found


@dataclass
class Model:
    """By order from 1: the probabilities of runs, and what their contexts leave to shorter runs."""

    languages: list[str]
    chances: list[Table]
    weights: list[Table]
    rest: float  # chance of a symbol that no training text has
    limits: np.ndarray | None = None  # nats per character, by language

    def chance(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Each language's probability of the last symbol, given the ones before it."""
        many = len(self.languages)
        if not order:
            return np.full((len(codes), many), self.rest)
        out, found = self.chances[order - 1].find(codes, many)
        missed = codes[~found]
        if len(missed):
            weight, _ = self.weights[order - 1].find(missed >> np.uint64(16), many)
            out[~found] = weight * self.chance(missed & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
        return out

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per symbol of each text under each model, and whether it has a letter."""
        codes, rows = _runs(texts)
        total, many = np.zeros((len(texts), len(self.languages))), np.bincount(rows, minlength=len(texts))
        lettered = np.bincount(rows, (codes & np.uint64(0xFFFF)) != _SPACE, len(texts)) > 0
        if len(codes):
            which, runs = pd.factorize(codes)
            bits, first = -np.log(self.chance(runs))[which], np.flatnonzero(np.diff(rows, prepend=-1))
            total[rows[first]] = np.add.reduceat(bits, first, axis=0, dtype=np.float64)
        return total / np.maximum(many, 1)[:, None], lettered


def _by_language(rows: DataFrame, key: str, value: Column, languages: list[str], other: float) -> DataFrame:
    """``key, values``: an array of each language's value, or ``other`` where it has none."""
    each = [F.coalesce(F.max(F.when(F.col("lang") == x, value)), F.lit(other)) for x in languages]
    return rows.groupBy(F.col(key).alias("key")).agg(F.array(*each).cast("array<float>").alias("values"))


def _table(rows: DataFrame, languages: int) -> Table:
    """Deal the stored ``key, values`` over files that tasks can read one by one."""
    files = 1 + rows.count() * languages // FILE_VALUES
    folder = new_run_dir(rows.sparkSession, "llm-language-model")
    (rows.withColumn("file", F.pmod("key", F.lit(files))).repartition(files, "file")
     .write.partitionBy("file").parquet(folder))
    return Table(folder, files)


def _level(counts: DataFrame, order: int, shorter: DataFrame | None, model: Model) -> DataFrame:
    """Add an order to the model from ``lang, run, times``; returns its probabilities.

    ``shorter`` has those of the order below.
    """
    ones, twos = F.count_if(F.col("times") == 1), F.count_if(F.col("times") == 2)
    share = F.least(F.greatest(ones / F.greatest(ones + 2 * twos, F.lit(1)), F.lit(0.1)), F.lit(0.95))
    discounts = F.broadcast(stored(counts.groupBy("lang").agg(share.alias("discount")), "discounts"))  # a row each
    before = F.shiftrightunsigned("run", 16)
    counts = counts.withColumn("context", before)
    totals = stored(counts.groupBy("lang", "context")
                    .agg(F.sum("times").alias("total"), F.count("*").alias("kinds")).join(discounts, "lang"), "contexts")
    weights = stored(_by_language(totals, "context", F.col("discount") * F.col("kinds") / F.col("total"),
                                  model.languages, 1.0), "weights")
    own = _by_language(counts.join(totals, ["lang", "context"]), "run",
                       F.greatest(F.col("times") - F.col("discount"), F.lit(0.0)) / F.col("total"), model.languages, 0.0)
    runs = (own.select(F.col("key").alias("run"), F.col("values").alias("own"))
            .join(weights.select(F.col("key").alias("context"), F.col("values").alias("weight")),
                  F.col("context") == before))
    if shorter is None:
        runs = runs.withColumn("less", F.array_repeat(F.lit(model.rest), len(model.languages)))
    else:
        runs = runs.join(shorter.select(F.col("key").alias("short"), F.col("values").alias("less")),
                         F.col("short") == F.col("run").bitwiseAND(F.lit((1 << 16 * (order - 1)) - 1)))
    left = F.zip_with("weight", "less", lambda a, b: a * b)
    chances = stored(runs.select(F.col("run").alias("key"), F.zip_with("own", left, lambda a, b: a + b)
                                 .cast("array<float>").alias("values")), "chances")
    model.weights.append(_table(weights, len(model.languages)))
    model.chances.append(_table(chances, len(model.languages)))
    return chances


def _fitted(counts: DataFrame) -> Model:
    """The models of all languages in the stored ``lang, run, times``."""
    languages = sorted(r[0] for r in counts.select("lang").distinct().collect())
    model = Model(languages, [], [], 1.0)
    if not languages:
        return model
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):  # a shorter run counts how many different symbols stand before it
        short = F.col("run").bitwiseAND(F.lit((1 << 16 * order) - 1))
        levels.append(stored(levels[-1].groupBy("lang", short.alias("run")).agg(F.count("*").alias("times")),
                             "character-runs"))
    model.rest = 1 / (levels[-1].select("run").distinct().count() + 1)
    shorter = None
    for order, level in enumerate(reversed(levels), 1):
        shorter = _level(level, order, shorter, model)
    return model


def _limits(texts: DataFrame, halves: Model) -> dict[str, float]:
    """The nats per character that nearly all ``texts`` of each language stay below.

    Languages are named with the half of the texts before them, and every text is
    judged by the models of the half that it is not in.
    """
    def judge(chunk: pa.RecordBatch) -> dict:
        known = np.array(chunk.column("lang").to_pylist(), object)
        entropy, _ = halves.entropies(chunk.column("text").to_pylist())
        entropy[np.array([x[0] for x in known])[:, None] == np.array([x[0] for x in halves.languages])] = np.inf
        best, least = entropy.argmin(1), entropy.min(1)
        judged = np.isfinite(least)  # not if the other half has no texts
        right = [halves.languages[b][1:] == x[1:] for b, x in zip(best, known)]
        return {"lang": [x[1:] for x in known], "right": judged & right,
                "step": np.ceil(STEPS * np.where(judged, least, 0)).astype(np.int64)}

    steps = (map_texts(texts, lambda: judge, "lang string, right boolean, step long").where("right")
             .groupBy("lang", "step").agg(F.count("*").alias("texts")))
    whole = Window.partitionBy("lang")  # a row for each step
    below = F.sum("texts").over(whole.orderBy("step")) >= ACCEPTED_SHARE * F.sum("texts").over(whole)
    rows = steps.withColumn("below", below).where("below").groupBy("lang").agg(F.min("step")).collect()
    return {lang: step / STEPS for lang, step in rows}


def train(docs: DataFrame) -> Model:
    """Learn the languages of ``docs`` (``text, lang``); rows without text or lang are left out.

    The models count every text.  To calibrate rejection, each half of the texts is
    also judged by models of the other half.  Languages with few texts accept any text.
    """
    half = F.pmod(F.xxhash64("text"), F.lit(2)).cast("string")  # copies of a text are in the same half
    known = (docs.where("text is not null and lang is not null")
             .select("text", F.concat(half, "lang").alias("lang")))
    of_halves = stored(map_texts(known, lambda: _counted, "lang string, run long, times long")
                       .groupBy("lang", "run").agg(F.sum("times").alias("times")), "character-runs")
    language = F.substring("lang", 2, 1 << 30)
    model = _fitted(stored(of_halves.groupBy(language.alias("lang"), "run").agg(F.sum("times").alias("times")),
                           "character-runs"))
    many = known.groupBy(language.alias("lang")).count().where(F.col("count") >= LEAST_TEXTS)
    if common := [r.lang for r in many.collect()]:
        limit = _limits(known.where(language.isin(common)), _fitted(of_halves))
        model.limits = np.array([1.05 * limit.get(x, np.inf) for x in model.languages])
    return model


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, predicted, score, entropy, accepted`` for each whole text.

    ``predicted`` is a learned language, the first by name if several fit alike,
    or ``und`` with score 0 if the text is null or has no letter.  ``score`` is
    its model's share of all models' mean probabilities of a character.
    ``accepted`` is false where even the best model fits worse than it does to
    nearly all texts of its own language.
    """
    def apply(chunk: pa.RecordBatch) -> dict:
        rows = chunk.num_rows
        if not model.languages:
            return {"doc_id": chunk.column("doc_id"), "predicted": [UNKNOWN] * rows, "score": [0.0] * rows,
                    "entropy": [None] * rows, "accepted": [False] * rows}
        entropy, lettered = model.entropies(chunk.column("text").to_pylist())
        best, at = entropy.argmin(1), np.arange(rows)
        share = np.exp(entropy[at, best][:, None] - entropy).sum(1)
        fits = lettered if model.limits is None else lettered & (entropy[at, best] <= model.limits[best])
        return {"doc_id": chunk.column("doc_id"),
                "predicted": [model.languages[b] if x else UNKNOWN for b, x in zip(best, lettered)],
                "score": np.where(lettered, 1 / share, 0.0),
                "entropy": pa.array(entropy[at, best], mask=~lettered), "accepted": fits}

    return map_texts(docs.select("doc_id", "text"), lambda: apply,
                     "doc_id long, predicted string, score double, entropy double, accepted boolean")
