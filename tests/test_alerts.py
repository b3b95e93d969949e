"""Service alerts: decoding, ingestion, and route delays while alerts are in force."""

from __future__ import annotations

import datetime as dt
import random

from feedwatch.operators import delays
from feedwatch.plans import alerts
from feedwatch.plans.ingest import IngestLayout
from feedwatch.schemas import LISTING, UPDATES
from feedwatch.sources import gtfs_realtime


def _message(entities) -> bytes:
    """A made-up feed of alerts, each a dict of periods, informed entities and texts."""
    feed = gtfs_realtime.feed_message_class()()
    feed.header.gtfs_realtime_version = "2.0"
    for i, given in enumerate(entities):
        entity = feed.entity.add(id=f"e{i}")
        if given is None:
            entity.vehicle.trip.trip_id = "t"
            continue
        entity.alert.SetInParent()
        for start, end in given.get("periods", []):
            entity.alert.active_period.add(**{k: v for k, v in (("start", start), ("end", end)) if v})
        for route, stop, trip in given.get("informed", []):
            informed = entity.alert.informed_entity.add(agency_id="a")
            informed.route_id, informed.stop_id = route, stop
            if trip is not None:
                informed.trip.trip_id = trip
        for text in given.get("header", []):
            entity.alert.header_text.translation.add(text=text)
        if "cause" in given:
            entity.alert.cause = given["cause"]
    return feed.SerializeToString()


def _polls(spark, feeds: list[tuple[dt.datetime, bytes]]):
    return spark.createDataFrame([(f"landing/alerts/service_alerts_{t:%Y%m%d_%H%M%S}.pb", t, len(c), c)
                                  for t, c in feeds], LISTING)


def test_delays_under_alert_match_row_by_row_work(spark):
    rng = random.Random(2)
    start = dt.datetime(2024, 3, 1, 20)
    epoch = int(start.replace(tzinfo=dt.timezone.utc).timestamp())

    def when() -> int:
        return rng.choice([0, epoch + rng.randint(-3, 40) * 3600])

    feeds = []
    for k in range(9):
        given = [{"periods": [(when(), when()) for _ in range(rng.randint(0, 2))],
                  "informed": [(rng.choice(["", "A", "B"]), rng.choice(["", "1", "2"]), rng.choice([None, None, "t"]))
                               for _ in range(rng.randint(0, 2))]} for _ in range(0 if k == 4 else rng.randint(1, 3))]
        feeds.append((start + dt.timedelta(hours=4 * k), given))
    updates = [(i, rng.choice(["A", "B", " ", None]), rng.choice(["1", "2", "", None]),
                rng.choice([None, 0, 301, 400, -20]), start + dt.timedelta(minutes=rng.randint(-300, 2400)))
               for i in range(600)]

    def concerned(route, stop, time) -> bool:
        shown = [given for t, given in feeds if t <= time]
        now = int(time.replace(tzinfo=dt.timezone.utc).timestamp())
        return any((not a["periods"] or any(s <= now and (not e or now < e) for s, e in a["periods"]))
                   and any(trip is None and (r or s) and r in ("", route) and s in ("", stop)
                           for r, s, trip in a["informed"]) for a in (shown[-1] if shown else []))

    want: dict = {}
    for _, route, stop, delay, time in updates:
        if route and route.strip():
            want.setdefault((route, concerned(route, stop, time)), []).append(delay)
    # An unreadable poll changes nothing.
    listing = _polls(spark, [(t, _message(given)) for t, given in feeds] + [(start + dt.timedelta(hours=9), b"\x0a")])
    decoded = alerts.decoded_alerts(listing)
    rows = spark.createDataFrame(updates, "trip_update_id long, route_id string, stop_id string, "
                                          "arrival_delay_seconds int, batch_time timestamp_ntz")
    assert set(rows.columns) <= set(UPDATES.names)
    got = delays.route_delay_under_alert(rows, decoded.where("decode_error is null"),
                                         gtfs_realtime.alert_rows(decoded))
    figures = {}
    for key, found in want.items():
        stated = [d for d in found if d is not None]
        figures[key] = (len(found), round(sum(stated) / len(stated), 6), sum(d > 300 for d in stated))
    assert {(r.route_id, r.under_alert): (r[2], round(r[3], 6), r[4]) for r in got.collect()} == figures
    assert len(figures) == 4


def test_trips_count_by_their_final_report(spark):
    t = dt.datetime(2024, 3, 1, 10)
    # Made-up reports: cancelled, then reinstated; added, then cancelled later in the same poll; without an id.
    rows = [(t, 1, "a", "r", "d", "3"), (t + dt.timedelta(minutes=1), 1, "a", "r", "d", "0"),
            (t, 2, "b", "r", "d", "1"), (t, 3, "b", "s", "d", "3"), (t, 4, " ", "r", "d", "3"), (t, 5, "c", "", "", "1")]
    df = spark.createDataFrame(rows, "batch_time timestamp_ntz, entity_position int, trip_id string, route_id string, "
                                     "start_date string, schedule_relationship string")
    assert sorted(map(tuple, delays.trip_cancellations(df).collect())) == [
        ("", "", 1, 1, 0), ("r", "d", 1, 0, 0), ("s", "d", 1, 0, 1)]
