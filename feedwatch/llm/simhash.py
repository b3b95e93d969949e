"""Near-duplicate documents by fingerprints that differ in at most three bits.

Similar texts have SimHash fingerprints that differ in few bits.  Pairs meet in
the middle: every fingerprint emits all variants with one changed bit or none,
so two fingerprints two bits apart emit a common variant.  For a third bit, the
64 bits are cut into three blocks and one block at a time is left out of the
variants: three changed bits either lie one or two in a block, and leaving out the
one that holds a single bit leaves two, or all lie in one block, and the rest is
equal.  What was left out is compared among the fingerprints that meet, by looking up
the values one or three bits away.  The work grows with the number of meeting
fingerprints, not with the number of their pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .tables import if_small, map_texts, stored

DISTANCE = 3
SEED = 42
_BLOCKS = [(0, 22), (22, 21), (43, 21)]  # first bit and number of bits
_LEFT_OUT = max(width for _, width in _BLOCKS)
_KEPT = 64 - min(width for _, width in _BLOCKS)
_ONE = [1 << i for i in range(_LEFT_OUT)]
_THREE = [sum(bits) for bits in combinations(_ONE, 3)]
_GAP = re.compile(rb"[\x20\x09-\x0D]")


def _parts(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """The text cut at white space into parts of at least ``size`` bytes."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + size)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end


def fingerprint(text: bytes, n: int) -> int:
    """Each bit is 1 if it is 1 in over half of the hashes of the text's ``n``-word shingles."""
    ones, total, words = np.zeros(64, np.int64), 0, []

    def count(shingles: list[bytes]) -> None:
        nonlocal ones, total
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", len(shingles))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones, total = ones + bits.sum(0, dtype=np.int64), total + len(shingles)

    for part in _parts(text.lower()):
        words = words[1 - n:] if n > 1 else []
        words = [*words, *part.split()]
        count([b" ".join(s) for s in zip(*(words[i:] for i in range(n)))])
    if not total and words:
        count([b" ".join(words)])
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def _fingerprints(n: int):
    def apply(chunk: pa.RecordBatch) -> dict:
        texts = chunk.column("text").cast(pa.binary()).to_pylist()
        return {"doc_id": chunk.column("doc_id"), "fingerprint": [fingerprint(t or b"", n) for t in texts]}
    return lambda: apply


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``meet, left_out, changed``: where to meet others, the bits left out there and the changed bit's number.

    ``meet`` holds a number for the block and whether a bit may be changed, then
    the kept bits.  Bits are numbered from 1; 0 stands for none.
    """
    for batch in batches:
        own = batch.column("fingerprint").to_numpy().view(np.uint64)
        for k, (first, width) in enumerate(_BLOCKS):
            turned = (own >> np.uint64(first)) | (own << np.uint64((64 - first) % 64))
            left_out = (turned & np.uint64((1 << width) - 1)).astype(np.int32)
            kept = (turned >> np.uint64(width)).astype(np.int64)
            near = (kept[:, None] ^ np.array([0] + [1 << i for i in range(64 - width)])) + (k << _KEPT)
            meet = np.column_stack([near, kept + (k + len(_BLOCKS) << _KEPT)])
            changed = np.append(np.arange(near.shape[1], dtype=np.int8), np.int8(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(meet.ravel()), pa.array(np.repeat(left_out, meet.shape[1])),
                 pa.array(np.tile(changed, len(own)))], ["meet", "left_out", "changed"])


def _fingerprints_of(meet: np.ndarray, left_out: np.ndarray, changed: np.ndarray) -> np.ndarray:
    """The fingerprints that emitted the variants."""
    block = (meet >> _KEPT) % len(_BLOCKS)
    first, width = np.array(_BLOCKS, np.uint64).T[:, block]
    kept = (meet & (1 << _KEPT) - 1) ^ (np.int64(1) << changed.astype(np.int64) >> 1)
    turned = (kept.astype(np.uint64) << width) | left_out.astype(np.uint64)
    return ((turned << first) | (turned >> (np.uint64(64) - first) % np.uint64(64))).view(np.int64)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of rows sorted by ``meet``, cut only between two values of it."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        if not len(columns[0]):
            continue
        last = np.searchsorted(columns[0], columns[0][-1])
        if held and (last or held[0][0][0] != columns[0][0]):
            yield [np.concatenate(c) for c in zip(*held, [c[:last] for c in columns])]
            held = []
        elif last:
            yield [c[:last] for c in columns]
        held.append([c[last:] for c in columns])
    if held:
        yield [np.concatenate(c) for c in zip(*held)]


def _linked(meet: np.ndarray, left_out: np.ndarray, changed: np.ndarray) -> np.ndarray:
    """Pairs of fingerprints that tie together all of a group that are ``DISTANCE`` bits or less apart."""
    own = _fingerprints_of(meet, left_out, changed)
    new = np.ones(len(meet), bool)
    new[1:] = (meet[1:] != meet[:-1]) | (left_out[1:] != left_out[:-1])
    # Equal variants: all are linked to the first, which then stands for them.
    pairs = [np.stack([own[~new], own[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))[~new]]])]
    meet, left_out, own = meet[new], left_out[new], own[new]
    same = np.append(meet[1:] == meet[:-1], False)
    company = same | np.append(False, same[:-1])
    meet, left_out, own = meet[company], left_out[company], own[company]
    group = np.cumsum(np.append(True, meet[1:] != meet[:-1])[:len(meet)])
    place = (group << _LEFT_OUT) + left_out
    changeable = meet >> _KEPT < len(_BLOCKS)
    for changes, rows in ((_ONE, np.flatnonzero(changeable)), (_THREE, np.flatnonzero(~changeable))):
        for change in changes if len(rows) else ():
            wanted = place[rows] ^ change
            at = np.minimum(np.searchsorted(place, wanted), len(place) - 1)
            found = place[at] == wanted
            pairs.append(np.stack([own[rows[found]], own[at[found]]]))
    pairs = np.concatenate(pairs, axis=1)
    return np.unique(np.sort(pairs, axis=0), axis=1)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for columns in _whole_groups(batches):
        a, b = _linked(*columns)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def close_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that connect all distinct longs ``fingerprint`` which differ in three bits or less.

    Every pair is that close.  Of many that are all close to each other, enough pairs are returned to connect them.
    """
    meeting = fingerprints.mapInArrow(_variants, "meet long, left_out int, changed tinyint")
    pairs = (meeting.repartition("meet").sortWithinPartitions("meet", "left_out", "changed")
             .mapInArrow(_pairs, "a long, b long").distinct())
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE)


def similar_fingerprints(docs: DataFrame, n: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs`` (``doc_id`` long, ``text``).

    Words are runs of bytes other than white space, with A-Z lower-cased; their
    ``n``-word shingles count as often as they occur.  A text of fewer words is
    one shingle; one without words, or null, has the fingerprint zero.  Documents
    are linked if their fingerprints differ in at most three bits, and
    ``component_id`` is the smallest doc_id that links lead to.  Rows without a
    doc_id take part but never name a component.  Other columns are ignored.
    """
    marked = stored(map_texts(docs.select(F.col("doc_id").cast("long"), "text"), _fingerprints(n),
                              "doc_id long, fingerprint long"), "fingerprints")
    each = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("named"), F.count("*").alias("many")),
                  "distinct-fingerprints")
    found = stored(components(close_fingerprints(each.select("fingerprint"))), "components")
    rooted = (each.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .where("many > 1 or root is not null")
              .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "named"))
    names = rooted.groupBy("root").agg(F.min("named").alias("component_id"))
    labels = stored(rooted.join(names, "root").select("fingerprint", "component_id"), "labels")
    return marked.join(if_small(labels), "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"))
