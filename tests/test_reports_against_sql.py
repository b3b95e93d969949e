"""Each stored-table report, check and monitor equals its reference SQL, on clean and odd tables."""

from __future__ import annotations

import os

import pytest

from feedwatch import jobs
from helpers import SQL_DIR, assert_same, duckdb_rows, reference_sql, rows_of

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(jobs, p.stem))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    assert_same(getattr(jobs, name)(spark, tables_dir), tables_dir, name)


TRAINS, TRIPS = "train_quality_suite", "trip_quality_suite"
SINGLE_CHECKS = {
    "check_total_rows": ((TRAINS, TRIPS), ["total_rows"]),
    "check_empty_batch": ((TRAINS, TRIPS), ["empty_api_response", "empty_feed_response"]),
    "check_missing_train_code": ((TRAINS,), ["missing_train_code"]),
    "check_duplicate_train_code": ((TRAINS,), ["duplicate_train_code"]),
    "check_missing_train_latitude": ((TRAINS,), ["missing_train_latitude"]),
    "check_missing_train_longitude": ((TRAINS,), ["missing_train_longitude"]),
    "check_train_status": ((TRAINS,), ["unexpected_train_status"]),
    "check_missing_trip_fields": ((TRIPS,), ["missing_trip_id", "missing_route_id", "missing_stop_id"]),
    "check_duplicate_trip_stop_time": ((TRIPS,), ["duplicate_trip_stop_time"]),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SINGLE_CHECKS)
def test_single_checks_are_the_suites_rows(spark, data_root, folder, name):
    tables_dir, (suites, checks) = os.path.join(data_root, folder), SINGLE_CHECKS[name]
    found = getattr(jobs, name)(spark, tables_dir)
    want = [row for suite in suites for row in duckdb_rows(tables_dir, reference_sql(suite))[1] if row[2] in checks]
    assert rows_of(found.collect()) == rows_of(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["latest_ingestion_freshness", "operational_monitoring_summary"])
def test_reports_at_a_moment(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    assert_same(getattr(jobs, name)(spark, tables_dir, as_of="2024-04-01 00:20:00"), tables_dir,
                f"{name}_at_test_moment")
