"""Best-fit packing of token sequences, planned on the histogram of their lengths.

Documents are tokenised and cut into pieces.  The number of pieces of each
length is all that the plan needs: best fit in decreasing order runs on these
counts, and yields runs such as "the next 900 pieces of length 310 go to
sequences 40 to 939 at place 700".  Each piece then takes the planned slot that
belongs to its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import map_texts, stored

CACHED_WORDS = 600_000
# About so many pieces are ranked together in one group.
RANKED_TOGETHER = 50_000


# A space at either end or beside other white space; NUL marks the cuts.
_LOOSE_SPACE = re.compile(r" (?:\s|$|(?<=^ )|(?<=\s ))|\0")
# So many new words are tokenised as one text.
WORDS_TOGETHER = 1000


@cache
def _tokenizer(path: str):
    """The tokenizer of a file, read once in each worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@cache
def _begins_word(path: str) -> np.ndarray:
    """For each token id, whether the token begins with a space, which byte-level BPE writes as a G with a dot."""
    vocabulary = _tokenizer(path).get_vocab()
    begins = np.zeros(max(vocabulary.values()) + 1, bool)
    begins[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
    return begins


class CachedTokenizer:
    """Token ids as little-endian unsigned 32-bit bytes, remembering words already seen.

    Byte-level BPE never joins a word with the single space that follows it, so
    a text in which spaces only stand alone between other characters can be
    tokenised word by word.  Any other text is tokenised in one piece.
    Strings that name special tokens become these, as in a plain call of the tokenizer.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer, self._begins = _tokenizer(path), _begins_word(path)
        self._known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in
                self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words.

        Words with their space in front are tokenised many at a time: where a
        token begins with a space, the next word begins.
        """
        joined = [w for w in words if w.startswith(" ") and not w[-1].isspace()]
        alone = list(words.difference(joined))
        blocks = [joined[i:i + WORDS_TOGETHER] for i in range(0, len(joined), WORDS_TOGETHER)]
        for block, ids in zip(blocks, self._encode(["".join(b) for b in blocks])):
            starts = np.flatnonzero(self._begins[np.frombuffer(ids, "<u4")]) * 4
            if len(starts) == len(block):
                self._known.update(zip(block, (ids[a:b] for a, b in pairwise([*starts.tolist(), len(ids)]))))
            else:  # a special token holds a space
                alone += block
        self._known.update(zip(alone, self._encode(alone)))

    def __call__(self, texts: list[str]) -> list[bytes]:
        split: list[list[str]] = []
        for text in texts:
            split.append([text] if _LOOSE_SPACE.search(text) else text.replace(" ", "\0 ").split("\0"))
        wanted = {w for words in split for w in words if w not in self._known}
        if len(self._known) + len(wanted) > CACHED_WORDS:
            self._known.clear()
            wanted = {w for words in split for w in words}
        self._learn(wanted)
        known = self._known
        return [b"".join([known[w] for w in words]) for words in split]


def cut_pieces(docs: DataFrame, tokenizer_path: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """``doc_id, piece, start, length, ids``: the token ids of every document in pieces.

    Each document ends with ``end_id``.  One longer than ``size`` is cut so that
    all its pieces but the first are full.  A null or empty text is ``end_id``
    alone.  ``ids`` holds little-endian unsigned 32-bit integers.
    """
    end = np.array([end_id], "<u4").tobytes()

    def make():
        tokenizer = CachedTokenizer(tokenizer_path)  # its words go when the task ends

        def apply(chunk: pa.RecordBatch) -> dict:
            rows: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids")}
            encoded = tokenizer([t or "" for t in chunk.column("text").to_pylist()])
            for doc_id, ids in zip(chunk.column("doc_id").to_pylist(), encoded):
                ids += end
                total = len(ids) // 4
                bounds = [0, *range((total - 1) % size + 1, total + 1, size)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    for name, value in zip(rows, (doc_id, piece, a, b - a, ids[4 * a:4 * b])):
                        rows[name].append(value)
            return rows
        return apply

    return map_texts(docs.select("doc_id", "text"), make,
                     "doc_id long, piece int, start long, length long, ids binary")


def plan(counts: dict[int, int], size: int) -> pd.DataFrame:
    """Slots for ``counts[length]`` pieces of each length, in sequences of ``size`` tokens.

    Row ``length, rank, bin, each, offset``: from ``rank`` on, pieces of that
    length fill sequences from ``bin`` on, ``each`` to a sequence, the first at
    ``offset``.  Sequences with the same room are handled together as a range,
    so the work depends on the number of lengths and not of pieces.
    """
    runs, rooms, used = [], [], 0
    free: dict[int, list[tuple[int, int]]] = {}  # room -> ranges of sequences

    def keep(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in free:
                insort(rooms, room)
            free.setdefault(room, []).append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, many = free[room].pop()
                if not free[room]:
                    del free[room], rooms[at]
            else:
                room, first, many = size, used, -(-left // (size // length))
                used += many
            each = room // length
            full = min(many, left // each)
            runs.append((length, rank, first, each, size - room))
            keep(room - each * length, first, full)
            rank, left = rank + full * each, left - full * each
            if full < many and left:  # fewer than ``each`` are left for the next sequence
                keep(room - left * length, first + full, 1)
                full, left = full + 1, 0
            keep(room, first + full, many - full)
    return pd.DataFrame(runs, columns=["length", "rank", "bin", "each", "offset"])


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, in groups of limited size.

    A length that very many pieces have is spread over groups by a hash; the
    groups' counts give each its first rank.
    """
    groups = max(1, pieces.count() // RANKED_TOGETHER)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (dealt.groupBy("length", "_group").agg(F.count("*").alias("_many"))
              .withColumn("_first", F.coalesce(F.sum("_many").over(before), F.lit(0))).drop("_many"))
    place = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece"))
    return (dealt.withColumn("_place", place).join(firsts, ["length", "_group"])
            .withColumn("rank", F.col("_first") + F.col("_place") - 1)
            .drop("_group", "_place", "_first"))


def pack(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``size`` tokens.

    ``pieces`` has ``doc_id, piece, length`` and any other columns except the
    two results and ``rank``; repeated rows each get a place of their own.
    Every sequence is filled from 0 without gaps.  No pieces give no rows.
    """
    pieces = stored(pieces, "pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    slots = {k: v.drop(columns="length").to_numpy() for k, v in plan(counts, size).groupby("length")}
    columns = pieces.columns
    schema = _ranked(pieces).select(*columns, "rank", F.lit(0).cast("long").alias("sequence_id"),
                                    F.lit(0).cast("long").alias("offset")).drop("rank").schema

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sequence, offset = np.zeros((2, len(frame)), np.int64)
            for length, at in frame.groupby("length").indices.items():
                runs, rank = slots[length], frame["rank"].to_numpy()[at]
                run = runs[np.searchsorted(runs[:, 0], rank, side="right") - 1]
                within = rank - run[:, 0]
                sequence[at] = run[:, 1] + within // run[:, 2]
                offset[at] = run[:, 3] + within % run[:, 2] * length
            yield frame.drop(columns="rank").assign(sequence_id=sequence, offset=offset)

    return _ranked(pieces).select(*columns, "rank").mapInPandas(place, schema)
