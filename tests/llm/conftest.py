"""Small made-up documents for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def made_up():
    """Made-up documents: copies, near copies, shared passages, repeated rows, empty and null texts."""
    import random

    rng = random.Random(5)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"Word{i}" for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 160))) for _ in range(60)]
    passage = " ".join(rng.choices(vocabulary, k=50))
    for k in range(12):
        edited = texts[k].split(" ")
        edited[rng.randrange(len(edited))] = "changed"
        texts += [" ".join(edited), texts[k], texts[k + 20] + "\n" + passage + "  " + texts[k + 30]]
    texts += ["", None, " \n\t ", "one", "a a a a a a a a " * 30, "long " * 30_000]
    rows = list(enumerate(texts))
    return [*rows, rows[3]]


@pytest.fixture
def docs(spark, made_up):
    """The documents with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in made_up],
                                 "doc_id long, text string, key int, token string").repartition(3)
