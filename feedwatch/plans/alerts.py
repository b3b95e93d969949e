"""Ingestion of the service-alert feed into the ledger and the alerts table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import row_id
from ..operators.cleaning import stamp_batch_rows
from ..schemas import POLL_KEY
from ..session import new_run_dir
from ..sources import gtfs_realtime, landing
from ..tables import written
from . import exports
from .ingest import IngestLayout
from .ledger import assign_ledger
from .store import TableStore


def decoded_alerts(listing: DataFrame) -> DataFrame:
    """The distinct alert polls of a listing, decoded once and written to the shared folder."""
    polls = landing.scan_landed_files(landing.distinct_listing(listing, landing.ALERT_FEED), landing.ALERT_FEED)
    return written(gtfs_realtime.decode_alert_payloads(polls), new_run_dir(listing.sparkSession, "decoded-alerts"))


def poll_outcomes(decoded: DataFrame) -> DataFrame:
    """Per alert poll: landed_path, status, record_count (0 when failed) and error_message."""
    error = F.coalesce("fetch_error", "decode_error")
    return decoded.select(
        *POLL_KEY, F.col("raw_file_path").alias("landed_path"),
        F.when(error.isNull(), "success").otherwise("failed").alias("status"),
        F.when(error.isNull(), F.col("row_count")).otherwise(0).cast("bigint").alias("record_count"),
        error.alias("error_message"))


def ingest_alerts(spark: SparkSession, listing: DataFrame, root: str, run_id: str | None = None) -> DataFrame:
    """Ingest landed alert polls into the store under ``root``; returns the run's stored rows.

    They are the rows of the alerts table with their place in the feed:
    ``entity_position``, ``period_position`` and ``informed_position``.  Payloads
    have an archive of their own, as alerts share their source with trip updates.
    """
    run_id, layout = run_id or f"alerts-{uuid.uuid4().hex}", IngestLayout(root.rstrip("/"))
    store = TableStore(spark, layout.tables).declare()
    archive = f"{layout.root}/alert-archive"
    exports.archive_payloads(spark, listing, archive, landing.ALERT_FEED)
    decoded = decoded_alerts(listing)
    created, rows = F.localtimestamp(), gtfs_realtime.alert_rows(decoded)

    def write() -> None:
        ledger = assign_ledger(poll_outcomes(decoded), store.read("batches"), store.max_id("batches"), archive)
        store.write("batches", ledger.withColumn("created_at", created), run_id, commit=False)
        alerts = stamp_batch_rows(rows, store.read_run("batches", run_id))
        store.write("alerts", alerts.withColumn("service_alert_id", row_id(F.col("batch_id"), F.col("ordinal")))
                    .withColumn("created_at", created), run_id, commit=False)

    store.run_alone(run_id, write)
    mine = F.col("run_id") == run_id
    places = (stamp_batch_rows(rows, store.read("batches", with_run=True).filter(mine))
              .select(row_id(F.col("batch_id"), F.col("ordinal")).alias("service_alert_id"),
                      "entity_position", "period_position", "informed_position"))
    return store.read("alerts", with_run=True).filter(mine).drop("run_id").join(places, "service_alert_id")
