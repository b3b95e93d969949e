"""Listing reports: projections and filters of the stored tables for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_space_blank
from ..schemas import RAIL_SOURCE, TRIP_SOURCE

LEDGER_COLUMNS = ["batch_id", "source_name", "endpoint_name", "batch_time", "record_count",
                  "status", "error_message", "raw_file_path", "processed_file_path",
                  "created_at"]
CHECK_COLUMNS = ["check_id", "batch_id", "source_name", "check_name", "issue_count", "status",
                 "details", "batch_time", "created_at"]
MONITOR_COLUMNS = ["batch_id", "source_name", "endpoint_name", "batch_time", "record_count",
                   "status", "error_message", "created_at"]
SNAPSHOT_COLUMNS = ["snapshot_id", "batch_id", "train_code", "train_status", "train_latitude",
                    "train_longitude", "train_date", "direction", "public_message",
                    "batch_time"]
UPDATE_DETAIL_COLUMNS = ["trip_update_id", "batch_id", "entity_id", "trip_id", "route_id",
                         "start_time", "start_date", "schedule_relationship", "vehicle_id",
                         "stop_sequence", "stop_id", "arrival_delay_seconds",
                         "departure_delay_seconds", "arrival_time_utc", "departure_time_utc",
                         "batch_time", "created_at"]
MISSING_TRIP_COLUMNS = ["trip_update_id", "batch_id", "entity_id", "trip_id", "route_id",
                        "start_time", "start_date", "vehicle_id", "stop_sequence", "stop_id",
                        "arrival_delay_seconds", "departure_delay_seconds", "batch_time"]
TRIP_STOP_TIME_KEY = ["batch_id", "trip_id", "stop_id", "arrival_time_utc", "departure_time_utc"]


def _flag(cond) -> F.Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def ingestion_batch_summary(batches: DataFrame) -> DataFrame:
    """The whole poll ledger, failed and late rows included."""
    return batches.select(*LEDGER_COLUMNS)


def quality_check_summary(checks: DataFrame) -> DataFrame:
    """Every recorded check result, orphans included."""
    return checks.select(*CHECK_COLUMNS)


def batch_record_trend(batches: DataFrame, source: str = RAIL_SOURCE) -> DataFrame:
    """One feed's ledger rows ordered by poll time (the only sorted report)."""
    return (batches.filter(F.col("source_name") == source)
            .select("batch_id", "source_name", "endpoint_name", "batch_time", "record_count",
                    "status")
            .orderBy("batch_time"))


def train_snapshot_detail(trains: DataFrame) -> DataFrame:
    """Every train snapshot with a flag for a missing coordinate (zero is a coordinate)."""
    missing = F.col("train_latitude").isNull() | F.col("train_longitude").isNull()
    return trains.select(*SNAPSHOT_COLUMNS, "created_at",
                         _flag(missing).alias("missing_coordinate_flag"))


def missing_coordinate_records(trains: DataFrame) -> DataFrame:
    """Snapshots lacking a latitude or a longitude."""
    return (trains.filter(F.col("train_latitude").isNull() | F.col("train_longitude").isNull())
            .select(*SNAPSHOT_COLUMNS))


def duplicate_train_codes(trains: DataFrame) -> DataFrame:
    """Non-NULL codes seen on more than one snapshot of a poll, with their counts."""
    return (trains.filter(F.col("train_code").isNotNull())
            .groupBy("batch_id", "train_code")
            .agg(F.count(F.lit(1)).alias("duplicate_count"))
            .filter(F.col("duplicate_count") > 1))


def trip_batch_summary(batches: DataFrame, source: str = TRIP_SOURCE) -> DataFrame:
    """The trip-update feed's ledger rows."""
    return batches.filter(F.col("source_name") == source).select(*MONITOR_COLUMNS)


def trip_quality_summary(checks: DataFrame, source: str = TRIP_SOURCE) -> DataFrame:
    """The trip-update feed's recorded checks."""
    return (checks.filter(F.col("source_name") == source)
            .select(*[c for c in CHECK_COLUMNS if c != "source_name"]))


def trip_update_detail(updates: DataFrame) -> DataFrame:
    """Every stop-time update with flags for missing trip, route or stop ids (spaces trimmed)."""
    return updates.select(
        *UPDATE_DETAIL_COLUMNS,
        _flag(is_space_blank(F.col("trip_id"))).alias("missing_trip_id_flag"),
        _flag(is_space_blank(F.col("route_id"))).alias("missing_route_id_flag"),
        _flag(is_space_blank(F.col("stop_id"))).alias("missing_stop_id_flag"))


def missing_trip_records(updates: DataFrame) -> DataFrame:
    """Stop-time updates whose trip id is NULL or only spaces."""
    return updates.filter(is_space_blank(F.col("trip_id"))).select(*MISSING_TRIP_COLUMNS)


def duplicate_trip_stop_times(updates: DataFrame) -> DataFrame:
    """(batch, trip, stop, arrival, departure) keys on more than one row; NULLs group together."""
    return (updates.groupBy(*TRIP_STOP_TIME_KEY)
            .agg(F.count(F.lit(1)).alias("duplicate_count"))
            .filter(F.col("duplicate_count") > 1))


def combined_batch_monitor(batches: DataFrame) -> DataFrame:
    """Ledger rows of every feed with the monitoring columns."""
    return batches.select(*MONITOR_COLUMNS)


def dashboard_rail_batch_trend(batches: DataFrame, source: str = RAIL_SOURCE) -> DataFrame:
    return (batches.filter(F.col("source_name") == source)
            .select("batch_id", "batch_time", "record_count", "status", "endpoint_name"))


def dashboard_combined_batch_trend(batches: DataFrame) -> DataFrame:
    return batches.select("batch_id", "source_name", "endpoint_name", "batch_time",
                          "record_count", "status", "error_message")


def dashboard_quality_timeline(checks: DataFrame, batches: DataFrame) -> DataFrame:
    """Every check with its poll's endpoint (NULL for orphans); batch_id is unique in the ledger."""
    endpoints = batches.select("batch_id", "endpoint_name")
    return (checks.join(endpoints, "batch_id", "left")
            .select("batch_id", "source_name", "endpoint_name", "check_name", "status",
                    "issue_count", "batch_time"))
