"""Remove word passages that occur more than once in a corpus, with sharded FM-indexes.

Every window of words has an anchor: the run of a few words in it with the
smallest hash.  Equal windows have equal anchors, so the windows of one anchor
meet in one shard and no document has to be compared with the whole corpus.
Anchors seen once cannot belong to repeated windows and are dropped on their
hashes alone.  The rest of the text is indexed, one FM-index over a wavelet tree
for each shard, and streamed against it: backward search narrows the rows of
the index that a window matches until the window is complete or stands alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import if_small, map_texts, stored
from .words import mixed, run_hashes, words_of

ANCHOR_WORDS = 12
SHARD_WORDS = 400_000  # words of text in an index, on average
PACKED = 3  # most words that the suffix sort compares at first; it doubles them until they exceed a window


class WaveletTree:
    """Ranks of symbols in a sequence, one row of packed bits for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, kinds: int) -> None:
        self._bits = range(max(1, int(kinds - 1).bit_length()) - 1, -1, -1)
        self._rows, self._before, self._zeros = [], [], []
        for bit in self._bits:
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, bool)), bitorder="little")
            row = packed.view(np.uint64)
            self._rows.append(row)
            self._before.append(np.concatenate(([0], np.cumsum(np.bitwise_count(row), dtype=np.int64)[:-1])))
            self._zeros.append(len(ones) - int(ones.sum()))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))
        self._starts = self._walk(np.arange(kinds), np.zeros(kinds, np.int64))

    def _walk(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, row, before, zeros in zip(self._bits, self._rows, self._before, self._zeros):
            cell = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[cell] + np.bitwise_count(row[cell] & mask)
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        return self._walk(symbol, at) - self._starts[symbol]


def repeated_windows(text: np.ndarray, starts: np.ndarray, times: np.ndarray, size: int) -> np.ndarray:
    """Which of the windows ``text[start:start + size]`` occur more than once in ``text``.

    ``text`` is word hashes with zeros between passages and after the last;
    ``times`` says how often the passage at each position stands for an equal one.
    """
    kinds, symbols = np.unique(text, return_inverse=True)
    end, bits = len(text), int(len(kinds)).bit_length()
    depth = min(PACKED, 63 // bits)  # their numbers have to fit into 63 bits
    following = np.zeros(end + depth, np.int64)
    following[:end] = symbols + 1
    packed = sum(following[k:k + end] << bits * (depth - 1 - k) for k in range(depth))
    while True:  # rank suffixes by ever more of their first words
        order = np.argsort(packed)
        rises = np.flatnonzero(np.diff(packed[order], prepend=-1))
        if depth >= size:
            break
        ranks, bounds, ranked = np.empty(end, np.int64), np.append(rises, end), depth
        ranks[order] = np.repeat(rises, np.diff(bounds))
        packed = ranks * (end + 1)
        packed[:max(0, end - depth)] += ranks[depth:] + 1
        depth *= 2
    tree = WaveletTree(symbols[order - 1], len(kinds))
    below = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=len(kinds)))))
    weight = np.concatenate(([0], np.cumsum(times[order])))
    # The last ranks but one give the rows that match a window's last words.
    active, tail = np.arange(len(starts)), starts + size - ranked
    low = ranks[tail]
    high = bounds[np.searchsorted(bounds, low, side="right")]
    for _ in range(size - ranked):
        more = weight[high] - weight[low] > 1
        active, tail, low, high = active[more], tail[more] - 1, low[more], high[more]
        word = symbols[tail]
        low, high = (below[word] + tree.rank(word, x) for x in (low, high))
    active = active[weight[high] - weight[low] > 1]
    found = np.zeros(len(starts), bool)
    found[active] = True
    return found


def _segments(size: int):
    """Cut texts into runs of windows with one anchor: its hash, the run's and its place."""
    reach = size - ANCHOR_WORDS + 1

    def apply(chunk: pa.RecordBatch) -> dict:
        words = words_of(chunk.column("text"), lower=False)
        hashes = words.hashes
        doc = np.repeat(np.arange(chunk.num_rows), np.diff(words.rows))
        none = np.zeros(0, np.int64)
        if len(hashes) < size:
            return {"anchor": none, "segment": none, "key": none, "first": none, "last": none}
        anchors = run_hashes(hashes, ANCHOR_WORDS)
        at = np.lib.stride_tricks.sliding_window_view(anchors, reach).argmin(1) + np.arange(len(hashes) - size + 1)
        whole = doc[:len(at)] == doc[size - 1:]
        start = np.flatnonzero(whole)
        new = np.flatnonzero((np.diff(at[start], prepend=-1) != 0) | (np.diff(doc[start], prepend=-1) != 0))
        first = start[new]
        last = start[np.append(new[1:], len(start)) - 1] if len(start) else none
        # A run is shorter than two windows, so its first and last one hold all its words.
        windows = run_hashes(hashes, size)
        segment = mixed(windows[first] + mixed(windows[last] + (last - first).astype(np.uint64)))
        begin = words.rows[doc[first]]
        return {"anchor": anchors[at[first]].view(np.int64), "segment": segment.view(np.int64),
                "key": chunk.column("key").to_numpy()[doc[first]], "first": first - begin, "last": last - begin}
    return lambda: apply


def _passages(size: int):
    """The text of each wanted run of windows."""
    def apply(chunk: pa.RecordBatch) -> dict:
        words = words_of(chunk.column("text"), lower=False)
        out: dict[str, list] = {k: [] for k in ("anchor", "segment", "times", "passage")}
        for row, wanted in enumerate(chunk.column("wanted").to_pylist()):
            base = words.rows[row]
            for one in wanted:
                a, b = words.starts[base + one["first"]], words.ends[base + one["last"] + size - 1]
                out["passage"].append(words.data[a:b].tobytes())
                for name in ("anchor", "segment", "times"):
                    out[name].append(one[name])
        return out
    return lambda: apply


def _search(size: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["anchor", "segment"], ignore_index=True)
        words = words_of(pa.array(frame["passage"], pa.binary()), lower=False)
        counts = np.diff(words.rows)
        gaps = np.arange(len(frame)) + words.rows[1:]
        text = np.zeros(len(words.hashes) + len(frame), np.uint64)
        is_word = np.ones(len(text), bool)
        is_word[gaps] = False
        text[is_word] = words.hashes
        row = np.repeat(np.arange(len(frame)), counts + 1)
        begins = words.rows[:-1] + np.arange(len(frame))
        starts = np.flatnonzero(np.arange(len(text)) + size <= (gaps[row]))
        found = repeated_windows(text, starts, frame["times"].to_numpy()[row], size)
        at, row = (starts - begins[row[starts]])[found], row[starts[found]]
        new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0))
        last = at[np.append(new[1:], len(at)) - 1] if len(at) else at
        spans = pd.DataFrame({"row": row[new], "at": list(np.stack((at[new], last), 1))}
                             ).groupby("row")["at"].agg(lambda pairs: np.concatenate(list(pairs)))
        return frame.loc[spans.index, ["anchor", "segment"]].assign(repeated=spans)
    return run


def _merged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join runs of windows that follow each other; a document keeps a few pairs of starts."""
    for frame in frames:
        out = []
        for pairs in frame["repeated"]:
            runs = np.sort(np.asarray(pairs).reshape(-1, 2), axis=0)  # the runs do not overlap
            new = np.append(True, runs[1:, 0] > runs[:-1, 1] + 1)
            out.append(np.stack((runs[new, 0], runs[np.append(new[1:], True), 1]), 1).ravel())
        yield pd.DataFrame({"key": frame["key"], "repeated": out})


def _covered(docs: DataFrame, size: int) -> DataFrame:
    """``key, repeated``: first and last starts of each text's windows that occur elsewhere too."""
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text")
    segments = stored(map_texts(keyed, _segments(size),
                                "anchor long, segment long, key long, first int, last int"), "segments")
    often = segments.groupBy("anchor").agg(F.count("*").alias("many")).where("many > 1").select("anchor")
    shared = stored(segments.join(often, "anchor"), "shared-segments")
    one = shared.groupBy("anchor", "segment").agg(
        F.count("*").alias("times"), F.min(F.struct("key", "first", "last")).alias("one"))
    wanted = stored(one.groupBy("one.key").agg(F.collect_list(
        F.struct("anchor", "segment", "times", "one.first", "one.last")).alias("wanted")), "wanted")
    some = keyed.join(if_small(wanted.select("key")), "key", "left_semi")
    passages = stored(map_texts(some.join(wanted, "key"), _passages(size),
                                "anchor long, segment long, times long, passage binary")
                      .dropDuplicates(["anchor", "segment"]), "passages")
    size_of_all = passages.agg(F.sum(F.length("passage"))).first()[0] or 0
    shards = 1 + size_of_all // (6 * SHARD_WORDS)
    found = (passages.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
             .applyInPandas(_search(size), "anchor long, segment long, repeated array<int>"))
    spans = (shared.join(stored(found, "repeated"), ["anchor", "segment"])
                  .select("key", F.expr("transform(repeated, x -> x + first)").alias("at"))
                  .groupBy("key").agg(F.flatten(F.collect_list("at")).alias("repeated")))
    return stored(spans.mapInPandas(_merged, "key long, repeated array<int>"), "covered")


def _kept(size: int):
    def apply(chunk: pa.RecordBatch) -> dict:
        words = words_of(chunk.column("text"), lower=False)
        texts, removed = chunk.column("text").to_pylist(), []
        for row, starts in enumerate(chunk.column("repeated").to_pylist()):
            a, b = words.rows[row], words.rows[row + 1]
            if not starts:
                removed.append(0)
                continue
            edge = np.zeros(b - a + 1, np.int64)
            np.add.at(edge, np.array(starts[::2]), 1)
            np.add.at(edge, np.array(starts[1::2]) + size, -1)
            gone = np.cumsum(edge[:-1]) > 0
            bounds = np.append(words.starts[a:b], words.begins[row + 1] - 1)
            change = np.flatnonzero(np.diff(gone, prepend=True, append=True))
            texts[row] = b"".join(words.data[bounds[x]:bounds[y]].tobytes()
                                  for x, y in zip(change[::2], change[1::2])).decode()
            removed.append(int(gone.sum()))
        return {"row": chunk.column("row"), "text": texts,
                "n_words": np.diff(words.rows), "n_removed": removed}
    return lambda: apply


def _judged(docs: DataFrame, size: int) -> DataFrame:
    """``row, text, n_words, n_removed``: each row as it was, and what is left of its text."""
    rows = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "text",
                       F.xxhash64("doc_id", "text").alias("key"))
    schema = rows.select("row", "text", F.lit(0).cast("long").alias("n_words"),
                         F.lit(0).cast("long").alias("n_removed")).schema
    return map_texts(rows.join(if_small(_covered(docs, size), "repeated"), "key", "left").select("row", "text", "repeated"),
                     _kept(size), schema)


def remove_repeats(docs: DataFrame, size: int = 35) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` for each row of ``docs``, without repeated passages.

    Words are runs of anything but white space.  A word goes if a window of
    ``size`` consecutive words around it starts anywhere else too, in another
    text or the same one; all places lose it.  Windows are judged on the texts
    as given.  What is left keeps its white space.  Texts of fewer than ``size``
    words stay as they are, a null text stays null and has no words, and repeated
    rows repeat each other's words.  Other columns are ignored.
    """
    return _judged(docs.select("doc_id", "text"), size).select("row.doc_id", "text", "n_words", "n_removed")


def with_texts_cut(docs: DataFrame, size: int = 35) -> DataFrame:
    """``docs`` with all its rows and columns, its texts cut as by ``remove_repeats``."""
    return _judged(docs, size).select(*("text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
