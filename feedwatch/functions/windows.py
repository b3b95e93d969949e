"""Windows over a bounded number of preceding rows, split by a value such as the day.

A window partitioned only by a coarse key (a feed) puts all of that key's
rows into one task.  When the frame looks back at most ``lookback`` rows, the
rows of each day can instead be computed on their own, once they are given a
halo: the last ``lookback`` rows of the same key from earlier days.  Halos come
from a table of the days' last rows, joined back on key and place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def split_window(df: DataFrame, keys: list[str], order: list[str], lookback: int,
                 part: Column, add_columns: Callable[[DataFrame, WindowSpec], DataFrame]) -> DataFrame:
    """Apply ``add_columns(frame, window)`` as if the window were partitioned by ``keys``.

    ``window`` is partitioned and ordered for the caller; frames built on it
    must look back at most ``lookback`` rows and never forward.  ``order``
    should be unique within a key, and ``part`` a value of the row that never
    falls as the order rises.
    """
    cols = df.columns
    ranged = df.withColumn("_range", part)
    # The last `lookback` rows of every (range, key) segment.
    backwards = Window.partitionBy("_range", *keys).orderBy(*[F.col(c).desc() for c in order])
    tails = (ranged.withColumn("_back", F.row_number().over(backwards))
             .filter(F.col("_back") <= lookback).drop("_back"))
    tails = tails.withColumn("_tail", F.row_number().over(
        Window.partitionBy(*keys).orderBy("_range", *order)))
    # Per segment: how many tail rows of its key lie in earlier ranges.
    per_segment = tails.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = F.coalesce(F.sum("_n").over(Window.partitionBy(*keys).orderBy("_range")
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = (per_segment.withColumn("_before", earlier)
              .filter(F.col("_before") > 0)
              .select(*keys, F.col("_range").alias("_target"),
                      F.explode(F.sequence(F.greatest(F.col("_before") - lookback + 1, F.lit(1)),
                                           F.col("_before"))).alias("_tail")))
    halo = (wanted.join(tails, [*keys, "_tail"])
            .select(*cols, F.col("_target").alias("_range"), F.lit(True).alias("_halo")))
    combined = ranged.withColumn("_halo", F.lit(False)).unionByName(halo)
    window = Window.partitionBy("_range", *keys).orderBy(*order)
    return add_columns(combined, window).filter(~F.col("_halo")).drop("_range", "_halo")


def latest_before(times: DataFrame, shown: DataFrame, column: str = "batch_time") -> DataFrame:
    """Each of the distinct ``times`` with ``shown_at``, the latest of the distinct times ``shown`` up to it.

    Times before the first one shown are left out.  Both tables are cut by day: a
    day's times see those shown on that day and the last one shown before it.
    """
    day = F.to_date(column)
    own = shown.select(day.alias("_day"), F.col(column).alias("shown_at"))
    last = own.groupBy("_day").agg(F.max("shown_at").alias("shown_at"))
    wanted = times.withColumn("_day", day)
    # Days are few, so one window over them may look back as far as it has to.
    days = wanted.select("_day").distinct().join(last, "_day", "full")
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_day", F.max("shown_at").over(earlier).alias("shown_at")).where("shown_at is not null")
    return (wanted.join(own.unionByName(carried), "_day").where(F.col("shown_at") <= F.col(column))
            .groupBy(column).agg(F.max("shown_at").alias("shown_at")))
