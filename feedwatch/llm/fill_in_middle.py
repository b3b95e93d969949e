"""Rearrange documents so that a model learns to fill in their middle, with piece tables.

A document is a list of descriptors (buffer, start, end) over two buffers that
never change: its encoded text and the sentinels.  Cutting splits descriptors
and an arrangement permutes them; the inverse permutation restores the text.
Hashes are fed descriptor by descriptor, so no rearranged copy is made for them.
"""

from __future__ import annotations

import hashlib
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from .tables import map_texts

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_SENTINELS = PREFIX + SUFFIX + MIDDLE
_MARKS = [(1, at, at + 3) for at in (0, 3, 6)]
# Places in the list prefix, middle, suffix, <P>, <S>, <M>, in output order.
ARRANGEMENTS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

Piece = tuple[int, int, int]  # buffer (0: text, 1: sentinels), start and end in it


def unit_ends(data: bytes) -> np.ndarray:
    """Where each unit ends: a word with the white space before it, or white space at the end."""
    space = _SPACES[np.frombuffer(data, np.uint8)]
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1 if len(space) else np.zeros(0, np.int64)
    return np.append(ends, len(space)) if len(space) and space[-1] else ends


def cut(pieces: list[Piece], at: int) -> list[Piece]:
    """Split the piece that holds place ``at`` of the text in two, of which one may be empty."""
    out = []
    for k, (buffer, start, end) in enumerate(pieces):
        if at <= end - start:
            return [*out, (buffer, start, start + at), (buffer, start + at, end), *pieces[k + 1:]]
        at -= end - start
        out.append((buffer, start, end))
    raise ValueError("the place to cut at lies beyond the text")


def arranged(pieces: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each after its sentinel."""
    whole = [*pieces, *_MARKS]
    return [whole[k] for k in ARRANGEMENTS[form]]


def original(output: bytes, form: str) -> list[Piece]:
    """The pieces of ``output`` (buffer 0) in the order of the text it was made from."""
    if form not in ARRANGEMENTS:
        return [(0, 0, len(output))]
    order, pieces, at = ARRANGEMENTS[form], [], 0
    for mark in order[::2]:
        _, a, b = _MARKS[mark - 3]
        found = output.index(_SENTINELS[a:b], at)
        pieces += [(0, at, found), (0, found, found + b - a)]
        at = found + b - a
    pieces = [*pieces[1:], (0, at, len(output))]  # nothing comes before the first sentinel
    return [pieces[order.index(k)] for k in range(3)]


def joined(pieces: list[Piece], text: bytes) -> bytes:
    """The text that the descriptors stand for."""
    return b"".join((text, _SENTINELS)[buffer][start:end] for buffer, start, end in pieces)


def digest(pieces: list[Piece], text: bytes) -> str:
    """SHA-256 of the text that the descriptors stand for, without building it."""
    total, buffers = hashlib.sha256(), (memoryview(text), memoryview(_SENTINELS))
    for buffer, start, end in pieces:
        total.update(buffers[buffer][start:end])
    return total.hexdigest()


def _characters(data: bytes, start: int, end: int) -> int:
    return int(np.count_nonzero(np.frombuffer(data, np.uint8)[start:end] & 0xC0 != 0x80))


def _rearrange(seed: int, rate: int, suffix_first: int):
    def one(key: str, data: bytes) -> tuple:
        ends = unit_ends(data)
        n = len(ends)
        first, second, whether, which = struct.unpack(">4I", hashlib.sha256(f"{seed}:{key}".encode()).digest()[:16])
        if not data or whether % 100 >= rate or any(s in data for s in (PREFIX, SUFFIX, MIDDLE)):
            return n, "plain", None, None, data, digest([(0, 0, len(data))], data)
        places = np.append(0, ends)
        a, b = (int(places[k]) for k in sorted((first % (n + 1), second % (n + 1))))
        pieces = cut(cut([(0, 0, len(data))], a), b)
        form = "spm" if which % 100 < suffix_first else "psm"
        output = arranged(pieces, form)
        return n, form, _characters(data, 0, a), _characters(data, a, b), joined(output, data), digest(output, data)

    def apply(chunk: pa.RecordBatch) -> dict:
        keys = chunk.column("doc_id").to_pylist()
        texts = chunk.column("text").cast(pa.binary()).to_pylist()
        rows = [one("" if k is None else str(k), t or b"") for k, t in zip(keys, texts)]
        names = ["n_units", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]
        return {"doc_id": chunk.column("doc_id"), **dict(zip(names, zip(*rows)))}
    return lambda: apply


def rearranged(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Each row of ``docs`` (``doc_id`` long, ``text``) with its middle moved to the end, or plain.

    A text is cut in front of white space at two places drawn from ``seed`` and
    its doc_id.  ``rate`` percent of the texts are rearranged, and of those
    ``suffix_first`` percent begin with the suffix (``spm``), the others with the
    prefix (``psm``).  Null and empty texts, and those that hold a sentinel, stay
    plain.  Returns ``doc_id, n_units, form, prefix_chars, middle_chars, output,
    output_sha256``; the lengths are null for plain rows.  Rows without a doc_id
    share one draw, repeated rows repeat their result, and other columns are ignored.
    """
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), _rearrange(seed, rate, suffix_first),
                     "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, "
                     "output string, output_sha256 string")


def restored(rows: DataFrame) -> DataFrame:
    """``rows`` of ``rearranged`` with ``text`` and ``text_sha256``, rebuilt from ``output`` and ``form``.

    They take the place of ``output``; all other columns stay.
    """
    kept = StructType([f for f in rows.schema if f.name not in ("output", "text", "text_sha256")])
    schema = StructType([*kept]).add("text", StringType()).add("text_sha256", StringType())

    def apply(chunk: pa.RecordBatch) -> dict:
        outputs = chunk.column("output").cast(pa.binary()).to_pylist()
        pieces = [original(o, form) for o, form in zip(outputs, chunk.column("form").to_pylist())]
        return {**{f.name: chunk.column(f.name) for f in kept},
                "text": [joined(p, o) for p, o in zip(pieces, outputs)],
                "text_sha256": [digest(p, o) for p, o in zip(pieces, outputs)]}

    return map_texts(rows, lambda: apply, schema, "output")
