"""Loading landed polls day after day into one store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.times import utc_wall_clock
from ..schemas import RAIL_ENDPOINT, RAIL_SOURCE, TRIP_ENDPOINT, TRIP_SOURCE
from ..session import new_run_dir
from ..sources import landing
from .ingest import IngestLayout, ingest_polls
from .store import RUN_COLUMN, TableStore

FEED = ["source_name", "endpoint_name"]
_COUNTS = ["new_polls", "failed_polls", "new_rows", "new_checks"]


def load_daily_polls(spark: SparkSession, listing: DataFrame, root: str) -> DataFrame:
    """Load each UTC landing day of the listing by a run of its own, in order, and report per day and feed.

    A day's run is named after the day and its files.  It is skipped if it is in the
    store already, so a load that was stopped can simply be started again; files
    that land on a day after its run make a further run.  The report counts what each
    run added and what the feed had in the store after it.
    """
    files = landing.poll_files(listing.withColumn("content", F.lit(None).cast("binary"))).join(
        listing.select(F.col("path").alias("raw_file_path"), "modified_at"), "raw_file_path")
    landed = files.select(F.to_date(utc_wall_clock(F.col("modified_at"))).alias("load_date"), *FEED, "raw_file_path")
    days = (landed.groupBy("load_date").agg(F.sum(F.xxhash64("raw_file_path").cast("decimal(38,0)")).alias("files"))
            .orderBy("load_date").collect())
    runs = {day.load_date: f"landed-{day.load_date}-{int(day.files) % 2**64:016x}" for day in days}
    by_day = new_run_dir(spark, "landed-by-day")
    landing.write_parts(listing.withColumn("load_date", F.to_date(utc_wall_clock(F.col("modified_at")))),
                        "load_date", by_day)
    for day, run_id in runs.items():
        ingest_polls(spark, spark.read.schema(listing.schema).parquet(f"{by_day}/load_date={day}"), root, run_id)
    store = TableStore(spark, IngestLayout(root.rstrip("/")).tables)
    loads = spark.createDataFrame(list(runs.items()), f"load_date date, {RUN_COLUMN} string")
    return daily_report(store, landed.select("load_date", *FEED).distinct().join(F.broadcast(loads), "load_date"))


def daily_report(store: TableStore, loads: DataFrame) -> DataFrame:
    """What each run of ``loads`` (load_date, run_id, feed) added to the store, and the feed's totals after it."""
    def count_of(table: str, name: str, source: str | None = None, endpoint: str | None = None) -> DataFrame:
        rows = store.read(table, with_run=True)
        if source:
            rows = rows.withColumns({"source_name": F.lit(source), "endpoint_name": F.lit(endpoint)})
        return rows.groupBy(RUN_COLUMN, *FEED).agg(F.count("*").alias(name))

    polls = store.read("batches", with_run=True).groupBy(RUN_COLUMN, *FEED).agg(
        F.count("*").alias("new_polls"), F.count_if(F.col("status") == "failed").alias("failed_polls"))
    endpoint = F.when(F.col("source_name") == RAIL_SOURCE, RAIL_ENDPOINT).otherwise(TRIP_ENDPOINT)
    checks = (store.read("checks", with_run=True).groupBy(RUN_COLUMN, "source_name")
              .agg(F.count("*").alias("new_checks")).withColumn("endpoint_name", endpoint))
    added = loads.select(RUN_COLUMN, *FEED)
    for part in (polls, count_of("trains", "new_rows", RAIL_SOURCE, RAIL_ENDPOINT),
                 count_of("updates", "new_rows", TRIP_SOURCE, TRIP_ENDPOINT), checks):
        added = added.unionByName(part, allowMissingColumns=True)
    order = store.spark.createDataFrame(list(enumerate(store.runs())), f"place int, {RUN_COLUMN} string")
    # One row for each run and feed, so the totals are a window over few rows.
    added = (added.groupBy(RUN_COLUMN, *FEED)
             .agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in _COUNTS))
             .join(F.broadcast(order), RUN_COLUMN))
    so_far = Window.partitionBy(*FEED).orderBy("place")
    totals = (added.withColumn("stored_polls", F.sum("new_polls").over(so_far))
              .withColumn("stored_rows", F.sum("new_rows").over(so_far)))
    return (loads.join(totals, [RUN_COLUMN, *FEED])
            .select("load_date", *FEED, *_COUNTS, "stored_polls", "stored_rows"))
