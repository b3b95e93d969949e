"""Stored tables and every report as temporary views, so they answer through spark.sql.

``register(spark, tables_dir)`` exposes the stored tables under their names
and each report under ``vw_<name>``; the views are the same lazy DataFrames
the jobs return, so Catalyst plans a SQL query over them like any other.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from .operators import delays, monitoring, reports
from .tables import read_table

TABLE_NAMES = ("batches", "trains", "updates", "checks", "landed_files")


def register(spark: SparkSession, tables_dir: str, as_of=None) -> list[str]:
    """Register tables and report views; returns the view names."""
    t = {n: read_table(spark, tables_dir, n) for n in TABLE_NAMES}
    for name, df in t.items():
        df.createOrReplaceTempView(name)
    b, tr, u, c = t["batches"], t["trains"], t["updates"], t["checks"]
    views = {
        "ingestion_batch_summary": reports.ingestion_batch_summary(b),
        "quality_check_summary": reports.quality_check_summary(c),
        "latest_quality_status": monitoring.latest_quality_status(b, c),
        "batch_record_trend": reports.batch_record_trend(b),
        "train_snapshot_detail": reports.train_snapshot_detail(tr),
        "missing_coordinate_records": reports.missing_coordinate_records(tr),
        "duplicate_train_codes": reports.duplicate_train_codes(tr),
        "poll_health_score": monitoring.poll_health_score(b, c),
        "latest_ingestion_freshness": monitoring.latest_ingestion_freshness(b, as_of),
        "batch_volume_anomaly": monitoring.batch_volume_anomaly(b),
        "operational_monitoring_summary": monitoring.operational_monitoring_summary(b, c, as_of),
        "trip_batch_summary": reports.trip_batch_summary(b),
        "trip_quality_summary": reports.trip_quality_summary(c),
        "trip_update_detail": reports.trip_update_detail(u),
        "trip_delay_by_route": delays.delay_by_route(u),
        "trip_delay_by_stop": delays.delay_by_stop(u),
        "missing_trip_records": reports.missing_trip_records(u),
        "duplicate_trip_stop_times": reports.duplicate_trip_stop_times(u),
        "combined_batch_monitor": reports.combined_batch_monitor(b),
        "dashboard_overview_kpis": monitoring.dashboard_overview_kpis(b),
        "dashboard_source_summary": monitoring.dashboard_source_summary(b),
        "dashboard_quality_issue_summary": monitoring.dashboard_quality_issue_summary(c),
        "dashboard_route_delay_rank": delays.route_delay_rank(u),
        "dashboard_stop_delay_rank": delays.stop_delay_rank(u),
        "dashboard_rail_batch_trend": reports.dashboard_rail_batch_trend(b),
        "dashboard_combined_batch_trend": reports.dashboard_combined_batch_trend(b),
        "dashboard_quality_timeline": reports.dashboard_quality_timeline(c, b),
        "dashboard_trip_quality_flags": delays.trip_quality_flags(u),
        "daily_feed_availability": monitoring.daily_feed_availability(b),
        "feed_outage_gaps": monitoring.feed_outage_gaps(b),
        "reconcile_ledger_counts": monitoring.reconcile_ledger_counts(b, tr, u, c),
        "route_delay_percentiles": delays.route_delay_percentiles(u),
        "approx_distinct_trips_per_route": delays.approx_distinct_trips_per_route(u),
        "latest_stop_estimates": delays.latest_stop_estimates(u),
        "route_delay_latest_estimates": delays.route_delay_latest_estimates(u),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(f"vw_{name}")
    return [f"vw_{n}" for n in views]
