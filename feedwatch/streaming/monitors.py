"""Reports kept current as ledger and stop-time update rows stream in.

Each report has a checkpointed streaming state and a result table that is
rewritten per micro-batch as a new version (``<result>/version=<epoch>``);
readers take the newest version, and a replayed micro-batch rewrites its own
version only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import delays, monitoring
from ..plans.store import TableStore

VERSION = "version"


def _write_version(df: DataFrame, result: str, epoch_id: int) -> None:
    (df.withColumn(VERSION, F.lit(epoch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(VERSION).parquet(result))


def read_latest(spark: SparkSession, result: str) -> DataFrame:
    """The newest version of a result table."""
    df = spark.read.parquet(result)
    newest = df.agg(F.max(VERSION)).first()[0]
    return df.filter(F.col(VERSION) == F.lit(newest)).drop(VERSION)


def _start(agg: DataFrame, body, checkpoint: str, mode: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = (agg.writeStream.outputMode(mode).foreachBatch(body)
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_route_delay(updates: DataFrame, result: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None
                      ) -> StreamingQuery:
    """Running per-route delay sums in the state store; each micro-batch rewrites the table.

    The state holds one row of counts and sums per route, so it grows with
    the number of routes, not with the stream.
    """
    sums = delays.delay_sums(updates, "route_id")

    def body(batch: DataFrame, epoch_id: int) -> None:
        _write_version(batch, result, epoch_id)
    return _start(sums, body, checkpoint, "complete", available_now, processing_time)


def route_delay_result(spark: SparkSession, result: str) -> DataFrame:
    """trip_delay_by_route from the newest running sums."""
    return delays.delay_stats(read_latest(spark, result), "route_id")


def start_feed_freshness(batches: DataFrame, result: str, checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None
                         ) -> StreamingQuery:
    """Each feed's latest successful poll time, as a running maximum in the state store.

    A late backfilled row with an older poll time cannot move it backwards.
    """
    latest = (batches.filter(F.col("status") == "success")
              .groupBy("source_name", "endpoint_name")
              .agg(F.max("batch_time").alias("latest_batch_time")))

    def body(batch: DataFrame, epoch_id: int) -> None:
        _write_version(batch, result, epoch_id)
    return _start(latest, body, checkpoint, "complete", available_now, processing_time)


def feed_freshness_result(spark: SparkSession, result: str, as_of=None) -> DataFrame:
    return monitoring.freshness_of(read_latest(spark, result), as_of)


def start_volume_anomaly(batches: DataFrame, root: str, checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None
                         ) -> StreamingQuery:
    """Volume verdicts revised as ledger rows arrive, late ones placed by poll time.

    Each micro-batch appends its ledger rows to a stored copy of the ledger
    (one run per micro-batch, so a replay replaces its own rows) and then
    recomputes the verdicts from that copy, so a late poll changes the
    verdicts of the up to five successes after it.  The ledger holds one row
    per poll, so the recomputation stays small next to the fact tables.
    """
    store = TableStore(spark=batches.sparkSession, root=f"{root}/ledger").declare()
    verdicts = f"{root}/verdicts"

    def body(batch: DataFrame, epoch_id: int) -> None:
        run = f"epoch-{epoch_id:012d}"
        store.write("batches", batch, run)
        ledger = store.read("batches")
        fresh = monitoring.batch_volume_anomaly(ledger)
        _write_version(fresh, verdicts, epoch_id)
    return _start(batches, body, checkpoint, "append", available_now, processing_time)


def volume_anomaly_result(spark: SparkSession, root: str) -> DataFrame:
    return read_latest(spark, f"{root}/verdicts")


def start_latest_estimates(updates: DataFrame, state: str, checkpoint: str,
                           available_now: bool = True, processing_time: str | None = None
                           ) -> StreamingQuery:
    """Upsert each micro-batch of stop-time updates into the latest-estimate state table.

    The state keeps one row per (trip, service date, stop).  A micro-batch
    is reduced to its own latest rows, merged with the newest state version by
    the same order-independent rule, and written as the next version, so the
    result does not depend on how polls are split into micro-batches.
    """
    spark = updates.sparkSession

    def body(batch: DataFrame, epoch_id: int) -> None:
        fresh = delays.estimate_rows(batch)
        previous = _previous_version(spark, state, epoch_id)
        merged = delays.merge_estimates(fresh) if previous is None else \
            delays.merge_estimates(previous, fresh)
        _write_version(merged, state, epoch_id)
    return _start(updates, body, checkpoint, "append", available_now, processing_time)


def _previous_version(spark: SparkSession, result: str, epoch_id: int) -> DataFrame | None:
    """The newest version written before ``epoch_id`` (a replayed epoch ignores its own)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(result)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return None
    df = spark.read.parquet(result).filter(F.col(VERSION) < F.lit(epoch_id))
    newest = df.agg(F.max(VERSION)).first()[0]
    if newest is None:
        return None
    return df.filter(F.col(VERSION) == F.lit(newest)).drop(VERSION)


def latest_estimates_result(spark: SparkSession, state: str) -> DataFrame:
    return read_latest(spark, state).select(*delays.ESTIMATE_COLUMNS)
