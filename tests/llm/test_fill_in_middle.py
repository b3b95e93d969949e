"""Moved middles against plain string work, and round trips of odd texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from feedwatch.llm import fill_in_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _plainly(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    n, hexes = len(units), hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(hexes[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    spm = h[3] % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, "spm" if spm else "psm", len(prefix), len(middle), output


def test_rows_match_plain_string_work(spark, docs, made_up):
    # Made-up texts with sentinels and with parts of them at the cuts.
    more = [(i, t) for i, t in enumerate(["a <P> b", "< < <", " P> <S P> ", "\x0b\x0c", "é ß ", "<M>"] * 20, 1000)]
    more.append((None, "no id"))
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    done = fill_in_middle.rearranged(rows)
    want = Counter(_plainly(i, t) for i, t in [*made_up, *more])
    got = done.collect()
    assert Counter(tuple(r)[:6] for r in got) == want
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert all(r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest() for r in got)
    back = fill_in_middle.restored(done.withColumnRenamed("n_units", "text")).collect()
    assert Counter((r.doc_id, r.text) for r in back) == Counter((i, t or "") for i, t in [*made_up, *more])
    assert all(r.text_sha256 == hashlib.sha256(r.text.encode()).hexdigest() for r in back)
    assert fill_in_middle.restored(fill_in_middle.rearranged(rows.limit(0))).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="<PSM> é\n", max_size=30), st.integers(0, 30), st.integers(0, 30), st.sampled_from(["psm", "spm"]))
def test_inverse_restores_any_cut(text, first, second, form):
    data = text.encode()
    if any(s in data for s in (b"<P>", b"<S>", b"<M>")):
        return
    places = [0, *fill_in_middle.unit_ends(data).tolist()]
    a, b = sorted((places[first % len(places)], places[second % len(places)]))
    pieces = fill_in_middle.cut(fill_in_middle.cut([(0, 0, len(data))], a), b)
    output = fill_in_middle.joined(fill_in_middle.arranged(pieces, form), data)
    assert fill_in_middle.joined(fill_in_middle.original(output, form), output) == data
