"""Fingerprint families against all pairs of documents."""

from __future__ import annotations

import random

import xxhash
from plain_words import words

from feedwatch.llm import simhash


def _families(prints: dict[int, int]) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[a] != label[b] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_families_match_all_pairs(docs, made_up):
    prints = {}
    for i, text in made_up:
        w = words((text or "").lower())
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k:k + 3]), 42) for k in range(max(1, len(w) - 2))] if w else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    label = _families(prints)
    rows = simhash.similar_fingerprints(docs).collect()
    assert len(rows) == len(made_up)
    assert {tuple(r) for r in rows} == {(i, f"{prints[i]:016x}", label[i]) for i in prints}


def test_every_distance_and_place_of_bits_is_found(spark):
    rng = random.Random(1)
    prints = []
    for _ in range(60):
        prints.append(rng.getrandbits(64))
        for first, last in ((0, 64), (0, 22), (22, 43), (43, 64)):
            for n in (1, 2, 3, 4):  # four bits away is too far
                prints.append(prints[-1] ^ sum(1 << b for b in rng.sample(range(first, last), n)))
    # A dense crowd around one fingerprint.
    crowd = rng.getrandbits(64)
    prints += [crowd ^ sum(1 << b for b in rng.sample(range(12), rng.randint(0, 12))) for _ in range(300)]
    prints = sorted({p - (p >> 63 << 64) for p in prints})
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long").repartition(5)
    found = [tuple(r) for r in simhash.close_fingerprints(df).collect()]
    assert all(0 < ((a ^ b) & (1 << 64) - 1).bit_count() <= 3 for a, b in found)
    label = {p: p for p in prints}

    def top(p):
        while label[p] != p:
            p = label[p]
        return p

    for a, b in found:
        label[max(top(a), top(b))] = min(top(a), top(b))
    for i, a in enumerate(prints):
        for b in prints[:i]:
            assert ((a ^ b) & (1 << 64) - 1).bit_count() > 3 or top(a) == top(b)


def test_odd_rows(spark):
    rows = [(None, "a b c d"), (5, "A  b\nc d"), (3, "a b c d"), (9, None), (8, ""), (8, ""), (None, None)]
    got = simhash.similar_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.component_id, r.doc_id or 0) for r in got) == [(3, 0), (3, 3), (3, 5), (8, 0), (8, 8), (8, 8), (8, 9)]
    assert {r.fingerprint for r in got if r.component_id == 8} == {"0" * 16}
    nobody = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.similar_fingerprints(nobody).collect() == []


def test_a_long_text_is_counted_part_by_part():
    text = ("one two  three\n" * 90_000).encode()
    assert len(text) > 1 << 20
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("one two three", "two three one", "three one two")]
    times = [90_000, 89_999, 89_999]
    want = sum(1 << b for b in range(64)
               if 2 * sum(n for h, n in zip(hashes, times) if h >> b & 1) > sum(times))
    assert simhash.fingerprint(text, 3) & (1 << 64) - 1 == want
