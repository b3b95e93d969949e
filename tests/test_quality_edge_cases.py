"""Check, report and monitor semantics on small hand-built tables, odd rows included."""

from __future__ import annotations

import datetime as dt

from feedwatch.operators import delays, monitoring, quality, reports
from feedwatch.schemas import BATCHES, CHECKS, TRAINS, UPDATES

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _batches(spark, rows):
    full = [(bid, src, "ep", t, None, None, n, status, None, T0) for bid, src, t, n, status in rows]
    return spark.createDataFrame(full, BATCHES)


def _trains(spark, rows):
    full = [(i, bid, status, lat, lon, code, None, None, None, T0, T0)
            for i, (bid, status, lat, lon, code) in enumerate(rows)]
    return spark.createDataFrame(full, TRAINS)


def _updates(spark, rows):
    full = [(i, bid, "E", trip, route, "08:00:00", "20240301", "0", "", seq, stop, ad, at, dd, dtm,
             T0, T0) for i, (bid, trip, route, stop, seq, ad, at, dd, dtm) in enumerate(rows)]
    return spark.createDataFrame(full, UPDATES)


def _checks_by_name(df):
    return {r["check_name"]: (r["issue_count"], r["status"]) for r in df.collect()}


def test_train_codes_statuses_and_coordinates(spark):
    import decimal
    d = decimal.Decimal
    batches = _batches(spark, [(1, "rail_api", T0, 6, "success")])
    trains = _trains(spark, [
        (1, "R", d("53.1"), d("-6.2"), "A"),
        (1, "t", d("0"), d("0"), "A"),
        (1, " R", None, d("-6.2"), "B"),
        (1, "X", d("53.1"), None, None),
        (1, None, d("53.1"), d("-6.2"), None),
        (1, "N", d("53.1"), d("-6.2"), " "),
    ])
    got = _checks_by_name(quality.train_quality_suite(batches, trains))
    assert got == {"total_rows": (6, "info"), "missing_train_code": (3, "fail"),
                   "duplicate_train_code": (4, "warning"),
                   "missing_train_latitude": (1, "warning"),
                   "missing_train_longitude": (1, "warning"),
                   "unexpected_train_status": (3, "warning")}
    dups = [tuple(r) for r in reports.duplicate_train_codes(trains).collect()]
    assert dups == [(1, "A", 2)]


def test_empty_and_failed_polls(spark):
    batches = _batches(spark, [(1, "rail_api", T0, 0, "success"),
                               (2, "rail_api", T0 + dt.timedelta(minutes=5), 0, "failed"),
                               (3, "gtfsr_api", T0, 0, "success")])
    trains = _trains(spark, [])
    updates = _updates(spark, [])
    rail = quality.train_quality_suite(batches, trains).collect()
    assert sorted((r.batch_id, r.check_name, r.issue_count, r.status) for r in rail) == [
        (1, "empty_api_response", 1, "fail"), (1, "total_rows", 0, "info")]
    trips = quality.trip_quality_suite(batches, updates).collect()
    assert sorted((r.batch_id, r.check_name) for r in trips) == [
        (3, "empty_feed_response"), (3, "total_rows")]
    checks = quality.train_quality_suite(batches, trains).selectExpr(
        "batch_id * 10 as check_id", "*", "batch_time as created_at")
    health = {r.batch_id: r.pipeline_health_status
              for r in monitoring.poll_health_score(batches, checks.select(*CHECKS.fieldNames()))
              .collect()}
    assert health == {1: "red", 2: "green"}


def test_trip_blanks_differ_between_checks_and_reports(spark):
    batches = _batches(spark, [(1, "gtfsr_api", T0, 3, "success")])
    updates = _updates(spark, [
        (1, "\t", "R1", "S1", 1, 10, 100, 10, 100),
        (1, "T1", " ", "S1", 2, 10, 100, 10, 100),
        (1, "T1", "R1", "S1", 2, 10, 100, 10, 100),
    ])
    got = _checks_by_name(quality.trip_quality_suite(batches, updates))
    assert got["missing_trip_id"] == (1, "warning")
    assert got["missing_route_id"] == (1, "warning")
    assert got["missing_stop_id"] == (0, "pass")
    assert got["duplicate_trip_stop_time"] == (2, "warning")
    flags = [(r.missing_trip_id_flag, r.missing_route_id_flag)
             for r in reports.trip_update_detail(updates).orderBy("trip_update_id").collect()]
    assert flags == [(0, 0), (0, 1), (0, 0)]
    dup = reports.duplicate_trip_stop_times(updates).collect()
    assert [r.duplicate_count for r in dup] == [2]


def test_delay_statistics_and_minimum_sample(spark):
    rows = [(1, "T", "R1", f"S{i}", i, d, 0, d, 0) for i, d in enumerate([300, 301, None, -1])]
    rows += [(1, "T", "R9", "S", i, 60, 0, 60, 0) for i in range(9)]
    rows += [(1, "T", "R10", "S", i, 61, 0, 61, 0) for i in range(10)]
    updates = _updates(spark, rows)
    stats = {r.route_id: r for r in delays.delay_by_route(updates).collect()}
    r1 = stats["R1"]
    assert (r1.stop_update_count, r1.avg_arrival_delay_seconds, r1.max_arrival_delay_seconds,
            r1.arrivals_over_5_mins_late) == (4, 200.0, 301, 1)
    ranked = {r.route_id: r for r in delays.route_delay_rank(updates).collect()}
    assert set(ranked) == {"R10"}
    assert ranked["R10"].avg_arrival_delay_minutes == 1.02


def test_volume_limits_are_exact(spark):
    def verdicts(history, nxt):
        rows = [(i + 1, "rail_api", T0 + dt.timedelta(minutes=5 * i), n, "success")
                for i, n in enumerate(history + [nxt])]
        out = monitoring.batch_volume_anomaly(_batches(spark, rows)).orderBy("batch_time").collect()
        return out[-1].volume_status
    assert verdicts([100], 79) == "low_volume_warning"
    assert verdicts([100], 80) == "normal"
    assert verdicts([100], 120) == "normal"
    assert verdicts([100], 121) == "high_volume_warning"
    assert verdicts([10, 12, 13], 14) == "normal"
    assert verdicts([0], 1) == "high_volume_warning"


def test_late_row_takes_its_place_by_poll_time(spark):
    rows = [(1, "rail_api", T0, 100, "success"),
            (3, "rail_api", T0 + dt.timedelta(minutes=10), 100, "success"),
            (2, "rail_api", T0 + dt.timedelta(minutes=5), 10, "success")]
    out = {r.batch_id: r for r in monitoring.batch_volume_anomaly(_batches(spark, rows)).collect()}
    assert out[2].volume_status == "low_volume_warning"
    assert out[3].previous_avg_record_count == 55.0


def test_freshness_boundaries(spark):
    as_of = T0 + dt.timedelta(hours=1)
    for age, want in [(600, "fresh"), (601, "warning"), (1800, "warning"), (1801, "stale"),
                      (-60, "fresh")]:
        rows = [(1, "rail_api", as_of - dt.timedelta(seconds=age), 5, "success"),
                (2, "rail_api", as_of, 0, "failed")]
        out = monitoring.latest_ingestion_freshness(_batches(spark, rows), as_of).collect()
        assert [r.freshness_status for r in out] == [want], age
        assert out[0].minutes_since_last_success == age / 60


def test_empty_ledger_kpis(spark):
    out = monitoring.dashboard_overview_kpis(_batches(spark, [])).collect()
    assert [tuple(r) for r in out] == [(0, None, None, None, None, None)]


def test_outage_gaps(spark):
    rows = [(1, "rail_api", T0, 5, "success"),
            (2, "rail_api", T0, 5, "success"),
            (3, "rail_api", T0 + dt.timedelta(minutes=30), 5, "success"),
            (4, "rail_api", T0 + dt.timedelta(minutes=61), 5, "success"),
            (5, "rail_api", T0 + dt.timedelta(minutes=200), 5, "failed")]
    out = monitoring.feed_outage_gaps(_batches(spark, rows)).collect()
    assert [(r.gap_start, r.gap_end, r.gap_minutes) for r in out] == [
        (T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(minutes=61), 31.0)]


def test_vehicle_position_jumps(spark):
    # Made-up positions: V1 moves 1 km in 60 s (60 km/h), then jumps about 111 km in
    # 60 s; its repeated report is counted once; V2 has a blank id, V3 an unset time.
    rows = [("V1", 1000, 53.0, -6.0), ("V1", 1000, 53.0, -6.0), ("V1", 1060, 53.009, -6.0),
            ("V1", 1120, 54.009, -6.0), (" ", 1000, 53.0, -6.0), (" ", 1060, 55.0, -6.0),
            ("V3", 0, 53.0, -6.0), ("V3", 60, 55.0, -6.0)]
    vehicles = spark.createDataFrame(
        rows, "vehicle_id string, timestamp_utc long, latitude double, longitude double")
    out = monitoring.vehicle_position_jumps(vehicles).collect()
    assert [(r.vehicle_id, r.from_timestamp_utc, r.to_timestamp_utc) for r in out] == [
        ("V1", 1060, 1120)]
    assert abs(out[0].distance_km - 111.2) < 0.5


def test_route_delay_by_hour(spark):
    rows = [(1, "T", "R1", "S", 1, 400, 0, 10, 0), (1, "T", "R1", "S", 2, 100, 0, None, 0),
            (1, "T", " ", "S", 3, 100, 0, 10, 0)]
    updates = _updates(spark, rows)
    out = [tuple(r) for r in delays.route_delay_by_hour(updates).collect()]
    assert out == [("R1", 12, 2, 250.0, 10.0, 1, 0)]


def test_spans_ignore_the_session_time_zone(spark):
    # Wall-clock poll times across the night clocks go forward in Dublin.
    rows = [(1, "rail_api", dt.datetime(2024, 3, 31, 0, 30), 5, "success"),
            (2, "rail_api", dt.datetime(2024, 3, 31, 2, 30), 5, "success")]
    spark.conf.set("spark.sql.session.timeZone", "Europe/Dublin")
    try:
        fresh = monitoring.latest_ingestion_freshness(
            _batches(spark, rows[:1]), dt.datetime(2024, 3, 31, 2, 30)).collect()
        gaps = monitoring.feed_outage_gaps(_batches(spark, rows)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert fresh[0].minutes_since_last_success == 120.0
    assert [g.gap_minutes for g in gaps] == [120.0]


def test_vehicle_id_reuse(spark):
    # Made-up positions: V1 on two trips in one poll, V2 twice on one trip, blank ids ignored.
    t = dt.datetime(2024, 3, 1, 10, 0)
    rows = [(t, "V1", "T1"), (t, "V1", "T2"), (t, "V2", "T3"), (t, "V2", "T3"), (t, "", "T4"),
            (t, "", "T5"), (t + dt.timedelta(minutes=5), "V1", "T1")]
    vehicles = spark.createDataFrame(rows, "batch_time timestamp_ntz, vehicle_id string, "
                                           "trip_id string")
    out = [tuple(r) for r in monitoring.vehicle_id_reuse(vehicles).collect()]
    assert out == [(t, "V1", 2, 2, ["T1", "T2"])]
