"""Latest estimates are order-independent; sketches stay within their stated error."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from feedwatch.functions.text import not_space_blank
from feedwatch.operators import delays
from feedwatch.tables import read_table


@pytest.fixture(scope="module")
def updates(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.01"), "updates")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_order_does_not_matter(spark, updates):
    whole = delays.latest_stop_estimates(updates)
    early = updates.filter(F.col("batch_id") % 2 == 0)
    late = updates.filter(F.col("batch_id") % 2 == 1)
    a = delays.merge_estimates(delays.latest_stop_estimates(early),
                               delays.latest_stop_estimates(late))
    b = delays.merge_estimates(delays.latest_stop_estimates(late),
                               delays.estimate_rows(early))
    assert _rows(a) == _rows(whole) == _rows(b)


def test_latest_estimate_is_most_recent_poll(spark, updates):
    est = delays.latest_stop_estimates(updates).limit(50).collect()
    for r in est[:10]:
        group = updates.filter((F.col("trip_id") == r.trip_id) & (F.col("stop_id") == r.stop_id)
                               & F.col("start_date").eqNullSafe(r.start_date)).collect()
        best = max(group, key=lambda g: (g.batch_time, g.batch_id, g.trip_update_id))
        assert r.trip_update_id == best.trip_update_id
        assert r.polls_seen == len(group)


def test_percentiles_within_rank_tolerance(spark, updates):
    got = {r.route_id: r for r in delays.route_delay_percentiles(updates).collect()}
    exact = (updates.filter(not_space_blank(F.col("route_id")))
             .groupBy("route_id").agg(F.sort_array(F.collect_list("arrival_delay_seconds"))
                                      .alias("v")).collect())
    for r in exact:
        values, n = r.v, len(r.v)
        g = got[r.route_id]
        assert g.n_arrivals == n
        if n == 0:
            assert g.p50_arrival_delay_seconds is None
            continue
        for q, p in ((0.5, g.p50_arrival_delay_seconds), (0.9, g.p90_arrival_delay_seconds)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == p]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_distinct_trips_within_five_percent(spark, updates):
    got = {(r.route_id, r.start_date): r for r in
           delays.approx_distinct_trips_per_route(updates).collect()}
    exact = (updates.filter(not_space_blank(F.col("route_id")) & not_space_blank(F.col("trip_id")))
             .groupBy("route_id", "start_date")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("trip_id").alias("d")).collect())
    assert len(exact) == len(got)
    for r in exact:
        g = got[(r.route_id, r.start_date)]
        assert g.stop_updates == r.n
        assert abs(g.distinct_trips - r.d) <= 0.05 * r.d


def test_streamed_estimates_equal_one_pass(spark, updates):
    import tempfile

    from feedwatch.streaming import monitors
    root = tempfile.mkdtemp(prefix="feedwatch-estimates-")
    for part in range(3):
        (updates.filter(F.col("batch_id") % 3 == part).coalesce(1)
         .write.parquet(f"{root}/updates/arrival={part}"))
    stream = (spark.readStream.option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", "1").schema(updates.schema)
              .parquet(f"{root}/updates"))
    monitors.start_latest_estimates(stream, f"{root}/state", f"{root}/ckpt").awaitTermination()
    streamed = monitors.latest_estimates_result(spark, f"{root}/state")
    assert _rows(streamed) == _rows(delays.latest_stop_estimates(updates))
