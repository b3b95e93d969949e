"""Find the words of documents that repeat passages of benchmark items.

A passage is a window of consecutive item words.  A document holds a window
only if it holds the window's rarest word, so each window is looked up by that
one word alone.  Where it stands in the window says where the window has to
begin in the document; a begin outside the document is ruled out by position,
and the rest is compared word by word.  Everything runs as built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

# Windows are broadcast, some 300 bytes each; more of them are taken in blocks
# of this many, each with its own pass over the documents.
WINDOWS_AT_ONCE = 200_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z lower-cased."""
    split = F.split(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(split, ""), F.array().cast("array<string>"))


def _windows(benchmark: DataFrame, texts: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """``window_id, window, token, ahead``: each window with its rarest word and the words ahead of it.

    Windows with equal words are one.  The second table has the ``items`` of each ``window_id``.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("item")).where("size(item) > 0")
    every = items.select(F.col("item_id").cast("string").alias("item"), F.explode(F.expr(
        f"transform(sequence(1, greatest(1, size(item) - {size - 1})), i -> slice(item, i, {size}))")).alias("window"))
    every = stored(every.withColumn("window_id", F.xxhash64("window")).distinct(), "item-windows")
    windows = stored(every.select("window_id", "window").distinct(), "windows")
    tokens = windows.select("window_id", F.posexplode("window").alias("ahead", "token"))
    used = stored(tokens.select("token").distinct(), "vocabulary")
    near = F.broadcast(used) if used.count() <= WINDOWS_AT_ONCE else used
    times = (texts.select(F.explode("words").alias("token")).join(near, "token")
             .groupBy("token").agg(F.count("*").alias("times")))
    rarest = (tokens.join(times, "token", "left").groupBy("window_id")
              .agg(F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "token", "ahead")).alias("r")))
    # A window with a word that no document has cannot occur.
    return (stored(windows.join(rarest.where("r.times > 0"), "window_id")
                   .select("window_id", "window", "r.token", "r.ahead"), "rare-words"),
            every.groupBy("window_id").agg(F.collect_set("item").alias("items")))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, size: int = 13) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, item_ids, contaminated`` for each row of ``docs``.

    A window is ``size`` consecutive words of an item; an item of fewer words is
    one window.  ``n_hit`` counts the document's words inside any occurrence of a
    window and ``item_ids`` lists, as sorted strings, the items with occurring
    windows.  A document is contaminated if a twentieth of its words or more are
    hit.  Null or empty texts have no words and items without words occur
    nowhere.  Repeated rows get equal results; a null item_id can be hit but is not
    listed.  Other columns are ignored.
    """
    key = [F.coalesce("doc_id", F.lit(-2**63)).alias("id"), F.xxhash64("text").alias("hash")]
    texts = docs.select(*key, _words(F.col("text")).alias("words"))
    windows, items = _windows(benchmark, texts, size)
    blocks = -(-windows.count() // WINDOWS_AT_ONCE) or 1
    block = F.pmod(F.xxhash64("window_id"), F.lit(blocks))
    begin = F.col("at") - F.col("ahead")
    placed = texts.select("id", "hash", "words", F.posexplode("words").alias("at", "token"))
    found = [placed.join(F.broadcast(windows.where(block == b)), "token")
             .where((begin >= 0) & (begin + F.size("window") <= F.size("words")))
             .where(F.slice("words", begin + 1, F.size("window")) == F.col("window"))
             .select("id", "hash", "window_id", begin.alias("begin"), F.size("window").alias("length"))
             for b in range(blocks)]
    hits = stored(reduce(DataFrame.union, found), "hits")
    places = (hits.select("id", "hash", "begin", "length").distinct()
              .select("id", "hash", F.explode(F.expr("sequence(begin, begin + length - 1)")).alias("at"))
              .distinct().groupBy("id", "hash").agg(F.count("*").alias("n_hit")))
    items = (hits.select("id", "hash", "window_id").distinct().join(items, "window_id")
             .groupBy("id", "hash").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("item_ids")))
    counted = docs.select("doc_id", *key, F.size(_words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (counted.join(places.join(items, ["id", "hash"]), ["id", "hash"], "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated")))
