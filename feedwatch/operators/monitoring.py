"""Pipeline monitoring over the ledger and check tables: health, freshness, volume, KPIs.

The ledger holds one row per poll (hundreds a day per feed), so it stays
small next to the fact tables; check rows are aggregated per batch before any
join with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exact import percent
from ..functions.times import minutes_between
from ..functions.windows import split_window
from ..schemas import RAIL_SOURCE

FRESH_MINUTES = 10
WARNING_MINUTES = 30
LOW_RATIO = (4, 5)    # below 0.8 x mean is low
HIGH_RATIO = (6, 5)   # above 1.2 x mean is high
HISTORY = 5
OUTAGE_MINUTES = 30

FEED = ["source_name", "endpoint_name"]


def _as_of(as_of: dt.datetime | str | Column | None) -> Column:
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(str(as_of)).cast("timestamp_ntz")


def _minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes from start to end (negative when end is earlier), zone-free."""
    return minutes_between(start, end)


def _successes(batches: DataFrame) -> DataFrame:
    return batches.filter(F.col("status") == "success")


def latest_quality_status(batches: DataFrame, checks: DataFrame,
                          source: str = RAIL_SOURCE) -> DataFrame:
    """Checks of the feed's poll with the highest ledger id, whatever its outcome."""
    latest = (batches.filter(F.col("source_name") == source)
              .agg(F.max("batch_id").alias("batch_id")))
    # A global aggregate is exactly one row, so broadcasting it is safe.
    return (checks.join(F.broadcast(latest), "batch_id")
            .select("batch_id", "source_name", "check_name", "issue_count", "status", "details",
                    "batch_time"))


def check_counts(checks: DataFrame) -> DataFrame:
    """Per batch_id: all, passed, warning and failed check rows."""
    return (checks.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("total_checks"),
                 F.count_if(F.col("status") == "pass").alias("passed_checks"),
                 F.count_if(F.col("status") == "warning").alias("warning_checks"),
                 F.count_if(F.col("status") == "fail").alias("failed_checks")))


def poll_health_score(batches: DataFrame, checks: DataFrame,
                      source: str = RAIL_SOURCE) -> DataFrame:
    """Red on any failing check, amber on any warning, else green, per poll of the feed."""
    counts = check_counts(checks)
    zero = F.lit(0).cast("bigint")
    scored = (batches.filter(F.col("source_name") == source)
              .join(counts, "batch_id", "left")
              .select("batch_id", "source_name", "endpoint_name", "batch_time", "record_count",
                      F.col("status").alias("batch_status"),
                      *[F.coalesce(F.col(c), zero).alias(c) for c in
                        ["total_checks", "passed_checks", "warning_checks", "failed_checks"]]))
    health = (F.when(F.col("failed_checks") > 0, "red")
              .when(F.col("warning_checks") > 0, "amber").otherwise("green"))
    return scored.withColumn("pipeline_health_status", health)


def _freshness(minutes: Column, fresh: int, warning: int) -> Column:
    return (F.when(minutes <= fresh, "fresh").when(minutes <= warning, "warning")
            .otherwise("stale"))


def latest_ingestion_freshness(batches: DataFrame, as_of=None, fresh: int = FRESH_MINUTES,
                               warning: int = WARNING_MINUTES) -> DataFrame:
    """Per feed that ever succeeded: its last success, age at ``as_of`` and verdict."""
    latest = _successes(batches).groupBy(*FEED).agg(F.max("batch_time").alias("latest_batch_time"))
    return freshness_of(latest, as_of, fresh, warning)


def freshness_of(latest: DataFrame, as_of=None, fresh: int = FRESH_MINUTES,
                 warning: int = WARNING_MINUTES) -> DataFrame:
    """Age and verdict for rows of (source_name, endpoint_name, latest_batch_time)."""
    minutes = _minutes_between(F.col("latest_batch_time"), _as_of(as_of))
    return (latest.withColumn("minutes_since_last_success", minutes)
            .withColumn("freshness_status",
                        _freshness(F.col("minutes_since_last_success"), fresh, warning))
            .select(*FEED, "latest_batch_time", "minutes_since_last_success",
                    "freshness_status"))


def volume_verdict(record_count: Column, hist_sum: Column, hist_n: Column) -> Column:
    """Exact comparison of a count with the mean hist_sum / hist_n of earlier polls."""
    scaled = record_count * hist_n * F.lit(LOW_RATIO[1])
    return (F.when(hist_n == 0, "not_enough_history")
            .when(scaled < hist_sum * F.lit(LOW_RATIO[0]), "low_volume_warning")
            .when(scaled > hist_sum * F.lit(HIGH_RATIO[0]), "high_volume_warning")
            .otherwise("normal"))


def volume_columns(df: DataFrame) -> DataFrame:
    """From (record_count, _hist_sum, _hist_n) add mean, difference and verdict."""
    mean = F.when(F.col("_hist_n") > 0, F.col("_hist_sum").cast("double") / F.col("_hist_n"))
    return (df.withColumn("previous_avg_record_count", mean)
            .withColumn("record_count_difference",
                        F.col("record_count") - F.col("previous_avg_record_count"))
            .withColumn("volume_status",
                        volume_verdict(F.col("record_count"), F.col("_hist_sum"),
                                       F.col("_hist_n")))
            .drop("_hist_sum", "_hist_n"))


def batch_volume_anomaly(batches: DataFrame, history: int = HISTORY) -> DataFrame:
    """Each success against the mean of up to ``history`` earlier successes of its feed.

    A trailing ROWS frame per feed, ordered by poll time then id, so a late
    backfilled row takes its place by poll time.  The frame is split over
    range partitions of (feed, time), so no feed is one task.
    """
    def trailing(df: DataFrame, w) -> DataFrame:
        frame = w.rowsBetween(-history, -1)
        return (df.withColumn("_hist_sum", F.sum("record_count").over(frame))
                .withColumn("_hist_n", F.count("record_count").over(frame)))
    rows = _successes(batches).select("batch_id", *FEED, "batch_time", "record_count")
    framed = split_window(rows, FEED, ["batch_time", "batch_id"], history,
                          F.to_date("batch_time"), trailing)
    return volume_columns(framed)


def poll_size_outliers(polls: DataFrame, history: int = HISTORY) -> DataFrame:
    """Each poll's payload size against the median of up to ``history`` earlier polls of its feed.

    ``polls`` has the feed, ``batch_time`` and ``payload_bytes`` of each payload file; of
    copies the largest counts.  Limits and labels are those of the record counts.
    """
    def trailing(df: DataFrame, w) -> DataFrame:
        earlier = F.array_sort(F.collect_list("payload_bytes").over(w.rowsBetween(-history, -1)))
        return df.withColumn("_earlier", earlier)

    sizes = polls.groupBy(*FEED, "batch_time").agg(F.max("payload_bytes").alias("payload_bytes"))
    n = F.size("_earlier")
    middle = F.when(n > 0, F.get("_earlier", F.floor((n - 1) / 2).cast("int"))
                    + F.get("_earlier", F.floor(n / 2).cast("int")))  # twice the median
    framed = split_window(sizes, FEED, ["batch_time"], history, F.to_date("batch_time"), trailing)
    return framed.select(*FEED, "batch_time", "payload_bytes", (middle / 2).alias("previous_median_bytes"),
                         volume_verdict(F.col("payload_bytes"), middle, F.when(n > 0, 2).otherwise(0))
                         .alias("size_status"))


def operational_monitoring_summary(batches: DataFrame, checks: DataFrame, as_of=None,
                                   source: str = RAIL_SOURCE) -> DataFrame:
    """Per poll of the feed: health, the feed's current freshness and the poll's volume verdict."""
    health = poll_health_score(batches, checks, source)
    fresh = latest_ingestion_freshness(batches.filter(F.col("source_name") == source), as_of)
    volume = (batch_volume_anomaly(batches.filter(F.col("source_name") == source))
              .select("batch_id", "volume_status", "previous_avg_record_count",
                      "record_count_difference"))
    return (health.join(fresh.drop("latest_batch_time"), FEED, "left")
            .join(volume, "batch_id", "left")
            .select("batch_id", "source_name", "endpoint_name", "batch_time", "record_count",
                    "batch_status", "pipeline_health_status", "minutes_since_last_success",
                    "freshness_status", "volume_status", "previous_avg_record_count",
                    "record_count_difference"))


def _status_count(status: str) -> Column:
    # sum(when) rather than count_if: an empty ledger gives NULL, not 0.
    return F.sum(F.when(F.col("status") == status, 1).otherwise(0)).cast("bigint")


def dashboard_overview_kpis(batches: DataFrame) -> DataFrame:
    """One row of headline ledger figures."""
    return (batches.agg(F.count(F.lit(1)).alias("total_batches"),
                        F.sum("record_count").cast("bigint").alias("total_records_processed"),
                        _status_count("success").alias("successful_batches"),
                        _status_count("failed").alias("failed_batches"),
                        F.max("batch_time").alias("latest_batch_time"))
            .select("total_batches", "total_records_processed", "successful_batches",
                    "failed_batches",
                    percent(F.col("successful_batches"), F.col("total_batches"))
                    .alias("batch_success_rate_percent"),
                    "latest_batch_time"))


def dashboard_source_summary(batches: DataFrame) -> DataFrame:
    """Per feed: polls, records, mean/min/max records per poll, outcomes, latest poll."""
    return (batches.groupBy(*FEED)
            .agg(F.count(F.lit(1)).alias("total_batches"),
                 F.sum("record_count").cast("bigint").alias("total_records_processed"),
                 F.avg("record_count").alias("avg_records_per_batch"),
                 F.min("record_count").alias("min_records_per_batch"),
                 F.max("record_count").alias("max_records_per_batch"),
                 F.count_if(F.col("status") == "success").alias("successful_batches"),
                 F.count_if(F.col("status") == "failed").alias("failed_batches"),
                 F.max("batch_time").alias("latest_batch_time")))


def dashboard_quality_issue_summary(checks: DataFrame) -> DataFrame:
    """Warning and failing checks per source, check name and status."""
    return (checks.filter(F.col("status").isin("warning", "fail"))
            .groupBy("source_name", "check_name", "status")
            .agg(F.count(F.lit(1)).alias("check_runs"),
                 F.sum("issue_count").cast("bigint").alias("total_issue_count"),
                 F.avg("issue_count").alias("avg_issue_count"),
                 F.max("issue_count").alias("max_issue_count"),
                 F.max("batch_time").alias("latest_check_time")))


def daily_feed_availability(batches: DataFrame) -> DataFrame:
    """Per feed and poll date: polls, successes, failures, empty successes, records, success rate."""
    return (batches.withColumn("poll_date", F.to_date("batch_time"))
            .groupBy(*FEED, "poll_date")
            .agg(F.count(F.lit(1)).alias("polls"),
                 F.count_if(F.col("status") == "success").alias("successful_polls"),
                 F.count_if(F.col("status") == "failed").alias("failed_polls"),
                 F.count_if((F.col("status") == "success") & (F.col("record_count") == 0))
                 .alias("empty_polls"),
                 F.sum("record_count").cast("bigint").alias("records"))
            .withColumn("success_rate_percent",
                        percent(F.col("successful_polls"), F.col("polls"))))


def feed_outage_gaps(batches: DataFrame, minutes: int = OUTAGE_MINUTES) -> DataFrame:
    """Stretches longer than ``minutes`` between consecutive distinct success times of a feed."""
    times = _successes(batches).select(*FEED, "batch_time").distinct()

    def previous(df: DataFrame, w) -> DataFrame:
        return df.withColumn("gap_start", F.lag("batch_time").over(w))
    return (split_window(times, FEED, ["batch_time"], 1, F.to_date("batch_time"), previous)
            .filter(F.col("gap_start").isNotNull())
            .select(*FEED, "gap_start", F.col("batch_time").alias("gap_end"),
                    _minutes_between(F.col("gap_start"), F.col("batch_time"))
                    .alias("gap_minutes"))
            .filter(F.col("gap_minutes") > minutes))


def reconcile_ledger_counts(batches: DataFrame, trains: DataFrame, updates: DataFrame,
                            checks: DataFrame, rail_source: str = RAIL_SOURCE,
                            trip_source: str = "gtfsr_api") -> DataFrame:
    """Ledger record_count against stored fact rows and the recorded total_rows check."""
    stored = (trains.groupBy("batch_id").agg(F.count(F.lit(1)).alias("stored_rows"))
              .withColumn("source_name", F.lit(rail_source))
              .unionByName(updates.groupBy("batch_id").agg(F.count(F.lit(1)).alias("stored_rows"))
                           .withColumn("source_name", F.lit(trip_source))))
    checked = (checks.filter(F.col("check_name") == "total_rows")
               .groupBy("batch_id").agg(F.max("issue_count").alias("checked_rows")))
    polls = (_successes(batches).filter(F.col("source_name").isin(rail_source, trip_source))
             .select("batch_id", "source_name", "record_count"))
    out = (polls.join(stored, ["batch_id", "source_name"], "left")
           .join(checked, "batch_id", "left")
           .withColumn("stored_rows", F.coalesce(F.col("stored_rows"), F.lit(0).cast("bigint"))))
    consistent = (F.col("record_count").isNotNull() & F.col("checked_rows").isNotNull()
                  & (F.col("record_count") == F.col("stored_rows"))
                  & (F.col("record_count") == F.col("checked_rows")))
    return out.select("batch_id", "source_name", "record_count", "stored_rows", "checked_rows",
                      F.when(consistent, 1).otherwise(0).alias("consistent"))


EARTH_RADIUS_KM = 6371.0088
MAX_SPEED_KMH = 150.0


def vehicle_position_jumps(vehicles: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH) -> DataFrame:
    """Consecutive reported positions of a vehicle that imply more than ``max_speed_kmh``.

    Positions are de-duplicated per (vehicle, timestamp, coordinates), since
    every poll repeats a vehicle's latest position; pairs are consecutive in
    timestamp order, and only pairs with time passing between them count.
    Distances are great-circle (haversine).  The one-row look-back runs over
    range partitions, so a vehicle reported in every poll is not one task.
    """
    points = (vehicles.filter((F.trim("vehicle_id") != "") & (F.col("timestamp_utc") > 0)
                              & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .select("vehicle_id", "timestamp_utc", "latitude", "longitude").distinct())
    def previous(df: DataFrame, w) -> DataFrame:
        return (df.withColumn("from_timestamp_utc", F.lag("timestamp_utc").over(w))
                .withColumn("from_latitude", F.lag("latitude").over(w))
                .withColumn("from_longitude", F.lag("longitude").over(w)))
    prev = (split_window(points, ["vehicle_id"], ["timestamp_utc", "latitude", "longitude"], 1,
                         F.floor(F.col("timestamp_utc") / 86400), previous)
            .filter(F.col("from_timestamp_utc").isNotNull()
                    & (F.col("timestamp_utc") > F.col("from_timestamp_utc"))))
    lat1, lat2 = F.radians("from_latitude"), F.radians("latitude")
    dlat = lat2 - lat1
    dlon = F.radians("longitude") - F.radians("from_longitude")
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(dlon / 2), 2)
    distance = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
    hours = (F.col("timestamp_utc") - F.col("from_timestamp_utc")).cast("double") / F.lit(3600.0)
    return (prev.withColumn("distance_km", distance)
            .withColumn("speed_kmh", F.col("distance_km") / hours)
            .filter(F.col("speed_kmh") > max_speed_kmh)
            .select("vehicle_id", "from_timestamp_utc", F.col("timestamp_utc").alias("to_timestamp_utc"),
                    "from_latitude", "from_longitude", "latitude", "longitude", "distance_km",
                    "speed_kmh"))


def vehicle_id_reuse(vehicles: DataFrame) -> DataFrame:
    """Vehicle ids reported on more than one trip within one poll.

    One id standing for several vehicles breaks position tracking and the
    jump check.  Groups are (poll, vehicle id), a handful of rows each.
    """
    return (vehicles.filter(F.trim("vehicle_id") != "")
            .groupBy("batch_time", "vehicle_id")
            .agg(F.count(F.lit(1)).alias("positions"),
                 F.count_distinct("trip_id").alias("distinct_trips"),
                 F.array_sort(F.collect_set("trip_id")).alias("trip_ids"))
            .filter(F.col("distinct_trips") > 1))
