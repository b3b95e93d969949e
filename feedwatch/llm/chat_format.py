"""Render conversations with any chat template and find each turn in the output.

The template is a black box from turns to text.  It is rendered for every
prefix of a conversation; what a further turn adds to the output is that turn's
span.  A template that changes earlier output when a turn is added has no such
spans, and is reported instead of giving a wrong loss mask.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role and text
_OPEN, _MIDDLE, _CLOSE = "<|im_start|>", "\n", "<|im_end|>\n"


def escaped(text: str) -> str:
    """Put a backslash into every ``<|``, so that no text can hold a control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    """Take out what ``escaped`` put in."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: marked turns of a role, a line break and a text, both escaped."""
    return "".join(f"{_OPEN}{escaped(role).replace(chr(10), '<|n|>')}{_MIDDLE}{escaped(text)}{_CLOSE}"
                   for role, text in turns)


def turn_spans(turns: list[Turn], template: Callable[[list[Turn]], str]) -> tuple[str, list[int], int | None]:
    """The output, where each turn ends in it, and the first turn that rewrote earlier output."""
    output, ends = template([]), []
    start = len(output)
    for k in range(1, len(turns) + 1):
        longer = template(turns[:k])
        if not longer.startswith(output):
            return template(turns), [], k - 1
        output = longer
        ends.append(len(output))
    return output, [start, *ends], None


def read_turn(span: str) -> Turn:
    """Role and text of one span of the default template's output."""
    role, _, text = span.removeprefix(_OPEN).removesuffix(_CLOSE).partition(_MIDDLE)
    return unescaped(role.replace("<|n|>", "\n")), unescaped(text)


def format_conversations(rows: DataFrame, template: Callable[[list[Turn]], str] = marked_turns) -> DataFrame:
    """``conv_id, formatted, spans, roles, rewritten_at`` for every conversation of ``rows``.

    ``rows`` has ``conv_id, turn, role, text``; turns are taken by ``turn``, then
    role and text, nulls first and as empty strings, and repeated rows are
    repeated turns.  ``spans`` holds the output's start of the first turn and the
    end of each; it is empty, and ``rewritten_at`` names a turn from 0, if the
    template rewrites history.  Rows without a conv_id form one conversation.
    A conversation is formatted in one place, as its output is one text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for conv_id, turns in zip(frame["conv_id"], frame["turns"]):
                own = [(t["role"], t["text"]) for t in turns]
                output, spans, rewritten = turn_spans(own, template)
                out.append((conv_id, output, spans, [role for role, _ in own], rewritten))
            made = pd.DataFrame(out, columns=["conv_id", "formatted", "spans", "roles", "rewritten_at"])
            yield made.astype({"conv_id": "Int64", "rewritten_at": "Int64"})

    return grouped.select(F.col("conv_id").cast("long"), "turns").mapInPandas(
        run, "conv_id long, formatted string, spans array<long>, roles array<string>, rewritten_at long")
