"""Split windows equal the plain per-key window, however the rows fall into ranges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedwatch.functions.windows import split_window


def _trailing(df, w):
    frame = w.rowsBetween(-5, -1)
    return (df.withColumn("s", F.sum("v").over(frame)).withColumn("c", F.count("v").over(frame))
            .withColumn("p", F.lag("t").over(w)))


@pytest.mark.parametrize("length", [1, 7, 60, 1000])
def test_split_window_matches_plain_window(spark, length):
    rng = random.Random(length)
    # Made-up series: one key with most rows, sparse keys, NULL values.
    rows = [("hot" if rng.random() < 0.7 else f"k{rng.randint(0, 5)}", t,
             None if rng.random() < 0.1 else rng.randint(0, 100)) for t in range(400)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    plain = _trailing(df, Window.partitionBy("k").orderBy("t"))
    split = split_window(df, ["k"], ["t"], 5, F.floor(F.col("t") / length), _trailing)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))
