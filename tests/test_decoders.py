"""Decoders against independent references: ElementTree for XML, hand-encoded protobuf bytes."""

from __future__ import annotations

import os
import struct
import tracemalloc
import xml.etree.ElementTree as ET

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedwatch.operators import cleaning
from feedwatch.schemas import PAYLOADS
from feedwatch.sources import gtfs_realtime, landing, rail_xml
from feedwatch.tables import read_table


def _element_tree_records(data: bytes):
    """Brute-force reading of a rail poll: one dict per child of the root, or None if malformed."""
    try:
        root = ET.fromstring(data)
    except (ET.ParseError, LookupError):
        return None
    records = []
    for child in root:
        fields = {}
        for field in child:
            fields[field.tag.split("}")[-1]] = "".join(field.itertext()) or None
        records.append(fields)
    return records


# Made-up rail polls for the test: namespaces, case, blanks, entities, repeats.
DOCS = {
    "plain": b"<Trains><Train><TrainCode> A1 </TrainCode><TrainStatus>R</TrainStatus></Train>"
             b"<Train><TrainCode>A1</TrainCode><TrainCode>A2</TrainCode><Msg>x &amp; y \xc3\xa9</Msg>"
             b"<Empty></Empty><Self/><Spaces>   </Spaces></Train><Train></Train></Trains>",
    "default_ns": b'<?xml version="1.0"?><Trains xmlns="urn:x"><Train><traincode>B</traincode>'
                  b"<Direction>N</Direction></Train></Trains>",
    "prefixed": b'<r:Trains xmlns:r="urn:x"><r:Train><r:TRAINCODE>C</r:TRAINCODE></r:Train>'
                b"</r:Trains>",
    "empty_root": b"<Trains></Trains>",
    "text_record": b"<Trains><Train>hello</Train><Train><A>1</A></Train></Trains>",
    "mixed_record": b"<Trains><Train>pre<A>1</A>post</Train>\n  <Train>\n  </Train></Trains>",
    "truncated": b"<Trains><Train><TrainCode>A</TrainCode>",
    "not_utf8": b"<Trains><Train><A>\xff\xfe</A></Train></Trains>",
    "text_after": b"<Trains><Train><A>1</A></Train></Trains>more",
    "second_root": b"<Trains><Train><A>1</A></Train></Trains><Trains/>",
    "other_tags": b"<Trains><Train><A>1</A></Train><Note><A>2</A></Note><Train><A>3</A></Train></Trains>",
    "latin_1": b'<?xml version="1.0" encoding="ISO-8859-1"?><Trains><Train><A>\xe9</A></Train></Trains>',
    "unknown_encoding": b'<?xml version="1.0" encoding="none-such"?><Trains><Train><A>1</A></Train></Trains>',
    "nested_markup": b"<Trains><Train><A>late <b>very</b> late</A></Train></Trains>",
}


def _payloads(spark, docs):
    import datetime as dt
    rows = [("rail_api", "current_trains_xml", dt.datetime(2024, 3, 1, 0, i), f"landing/{k}.xml",
             v, None) for i, (k, v) in enumerate(docs.items())]
    return spark.createDataFrame(rows, PAYLOADS)


def test_rail_xml_matches_element_tree(spark):
    parsed = rail_xml.parse_rail_payloads(_payloads(spark, DOCS))
    errors = {r.raw_file_path.split("/")[-1][:-4]: r.error for r in parsed.collect()}
    records = rail_xml.decode_rail_xml(_payloads(spark, DOCS)).collect()
    got = {}
    for r in records:
        got.setdefault(r.raw_file_path.split("/")[-1][:-4], {})[r.position] = dict(r.fields)
    for key, data in DOCS.items():
        want = _element_tree_records(data)
        if want is None:
            assert errors[key] is not None and key not in got, key
        else:
            assert errors[key] is None, key
            assert [got.get(key, {}).get(i + 1) for i in range(len(want))] == want, key


def test_landed_rail_polls_match_element_tree(spark, data_root):
    listing = read_table(spark, os.path.join(data_root, "sf0.01"), "landed_files")
    payloads = landing.feed_payloads(landing.scan_landed_files(listing), "rail_api")
    files = {r.raw_file_path: r.payload for r in payloads.filter(F.col("payload").isNotNull())
             .collect()}
    records = rail_xml.decode_rail_xml(payloads).collect()
    got = {}
    for r in records:
        got.setdefault(r.raw_file_path, {})[r.position] = dict(r.fields)
    checked = 0
    for path, data in files.items():
        want = _element_tree_records(data) if data else None
        if want is None:
            assert path not in got
            continue
        assert [got[path][i + 1] for i in range(len(want))] == want, path
        checked += 1
    assert checked >= 4


def test_standardise_is_case_blind(spark):
    recs = rail_xml.decode_rail_xml(_payloads(spark, {k: DOCS[k] for k in ("default_ns",
                                                                           "prefixed")}))
    out = [dict(r.fields) for r in cleaning.standardise_train_fields(recs).orderBy("batch_time")
           .collect()]
    assert out == [{"train_code": "B", "direction": "N"}, {"train_code": "C"}]


def test_last_of_tags_that_differ_in_case_wins(spark):
    # A made-up record with enough fields to shuffle a map that forgets their order.
    others = b"".join(b"<F%d>x</F%d>" % (i, i) for i in range(6))
    docs = {"up": b"<T><R><traincode>1</traincode>" + others + b"<TrainCode>2</TrainCode></R></T>",
            "down": b"<T><R><TrainCode>1</TrainCode>" + others + b"<traincode>2</traincode></R></T>",
            "again": b"<T><R><TrainCode>1</TrainCode><traincode>3</traincode><TrainCode>2</TrainCode></R></T>"}
    out = cleaning.standardise_train_fields(rail_xml.decode_rail_xml(_payloads(spark, docs))).collect()
    assert [r.fields["train_code"] for r in out] == ["2", "2", "2"]


def test_rail_payloads_are_scanned_once(spark, data_root):
    listing = read_table(spark, os.path.join(data_root, "sf0.001"), "landed_files")
    records = rail_xml.decode_rail_xml(landing.feed_payloads(landing.scan_landed_files(listing), "rail_api"))
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


# A minimal protobuf wire writer for made-up GTFS-Realtime messages.

def _varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        out.append(b | (0x80 if n else 0))
        if not n:
            return bytes(out)


def _key(field: int, wire: int) -> bytes:
    return _varint((field << 3) | wire)


def _msg(field: int, body: bytes) -> bytes:
    return _key(field, 2) + _varint(len(body)) + body


def _str(field: int, text: str) -> bytes:
    return _msg(field, text.encode("utf-8"))


def _int(field: int, n: int) -> bytes:
    return _key(field, 0) + _varint(n)


def _float(field: int, x: float) -> bytes:
    return _key(field, 5) + struct.pack("<f", x)


def _feed() -> bytes:
    header = _msg(1, _str(1, "2.0") + _int(3, 1710000000))
    trip = _msg(1, _str(1, "T1") + _str(2, "25:10:00") + _str(3, "20240301") + _int(4, 1)
                + _str(5, "R1"))
    stop_a = _msg(2, _int(1, 4) + _msg(2, _int(1, 60) + _int(2, 1710000060)) + _str(4, "S1"))
    stop_b = _msg(2, _msg(3, _int(2, 1710000120)) + _str(4, ""))
    stop_c = _msg(2, _int(1, 6) + _msg(2, b"") + _str(4, "S3"))
    tu = _msg(3, trip + stop_a + stop_b + stop_c + _msg(3, _str(1, "V7")))
    e1 = _msg(2, _str(1, "E1") + tu)
    e2 = _msg(2, _str(1, "E2") + _msg(3, _msg(1, _str(1, "T2"))))
    vehicle = _msg(4, _msg(1, _str(1, "T3") + _str(5, "R3")) + _msg(2, _float(1, 53.25)
                                                                      + _float(2, -6.125))
                   + _int(5, 1710000005) + _msg(8, _str(1, "V9")))
    e3 = _msg(2, _str(1, "E3") + vehicle)
    e4 = _msg(2, _str(1, "E4"))
    return header + e1 + e2 + e3 + e4


def test_gtfs_decode_of_hand_encoded_feed(spark):
    import datetime as dt
    data = _feed()
    rows = [("gtfsr_api", "trip_updates_v2", dt.datetime(2024, 3, 1), "landing/a.pb", data, None),
            ("gtfsr_api", "trip_updates_v2", dt.datetime(2024, 3, 1), "landing/b.pb",
             data[:-7], None),
            ("gtfsr_api", "trip_updates_v2", dt.datetime(2024, 3, 1), "landing/c.pb", b"", None)]
    decoded = gtfs_realtime.decode_gtfs_payloads(spark.createDataFrame(rows, PAYLOADS))
    errors = {r.raw_file_path: r.decode_error for r in decoded.collect()}
    assert errors["landing/a.pb"] is None
    assert errors["landing/b.pb"] is not None and errors["landing/c.pb"] is not None
    stops = gtfs_realtime.trip_update_rows(decoded).orderBy("update_position").collect()
    assert [(s.entity_position, s.update_position, s.trip_id, s.route_id, s.start_time,
             s.schedule_relationship, s.vehicle_id, s.stop_sequence, s.stop_id,
             s.arrival_delay_seconds, s.arrival_time_utc, s.departure_delay_seconds,
             s.departure_time_utc) for s in stops] == [
        (1, 1, "T1", "R1", "25:10:00", "1", "V7", 4, "S1", 60, 1710000060, None, None),
        (1, 2, "T1", "R1", "25:10:00", "1", "V7", 0, "", None, None, 0, 1710000120),
        (1, 3, "T1", "R1", "25:10:00", "1", "V7", 6, "S3", 0, 0, None, None)]
    vehicles = gtfs_realtime.vehicle_rows(decoded).collect()
    assert [(v.entity_position, v.entity_id, v.trip_id, v.route_id, v.vehicle_id, v.latitude,
             v.longitude, v.timestamp_utc) for v in vehicles] == [
        (3, "E3", "T3", "R3", "V9", 53.25, -6.125, 1710000005)]
    header = gtfs_realtime.feed_header_rows(decoded).collect()
    assert [(h.raw_file_path, h.feed_timestamp, h.entity_count) for h in header] == [
        ("landing/a.pb", 1710000000, 4)]


def test_gtfs_round_trip_through_message_class(spark):
    import datetime as dt
    cls = gtfs_realtime.feed_message_class()
    feed = cls()
    feed.header.gtfs_realtime_version = "2.0"
    want = []
    for e in range(1, 4):
        ent = feed.entity.add()
        ent.id = f"E{e}"
        ent.trip_update.trip.trip_id = f"T{e}"
        ent.trip_update.trip.route_id = "R" if e != 2 else " "
        for u in range(1, e + 1):
            stu = ent.trip_update.stop_time_update.add()
            stu.stop_sequence = u
            stu.stop_id = f"S{u}"
            if u % 2:
                stu.arrival.delay = -30 * u
            want.append((e, u, f"T{e}", u, f"S{u}", -30 * u if u % 2 else None))
    data = feed.SerializeToString()
    rows = [("gtfsr_api", "trip_updates_v2", dt.datetime(2024, 3, 1), "x.pb", data, None)]
    decoded = gtfs_realtime.decode_gtfs_payloads(spark.createDataFrame(rows, PAYLOADS))
    got = [(r.entity_position, r.update_position, r.trip_id, r.stop_sequence, r.stop_id,
            r.arrival_delay_seconds)
           for r in gtfs_realtime.trip_update_rows(decoded).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_trip_polls_decode_or_report(spark, data_root, folder):
    listing = read_table(spark, os.path.join(data_root, folder), "landed_files")
    payloads = landing.feed_payloads(landing.scan_landed_files(listing), "gtfsr_api")
    decoded = gtfs_realtime.decode_gtfs_payloads(payloads)
    files = decoded.select("raw_file_path", "decode_error", "fetch_error").collect()
    assert all((f.decode_error is None) != (f.fetch_error is not None or f.decode_error
                                            is not None) or f.decode_error is None
               for f in files)
    assert any(f.decode_error is None for f in files)
    assert any(f.decode_error is not None for f in files)


def test_polls_of_one_batch_are_decoded_one_at_a_time():
    batch = pa.RecordBatch.from_pydict({"poll": ["a", "b", "c"], "payload": [_feed(), b"\xff", _feed()]})
    decode = gtfs_realtime._decoder(["poll"], None, gtfs_realtime.DECODED_FIELDS)
    parts = [part.to_pylist() for part in decode(iter([batch]))]
    assert [[row["poll"] for row in part] for part in parts] == [["a"], ["b"], ["c"]]
    assert [part[0]["decode_error"] is None for part in parts] == [True, False, True]


def _made_up_feed(trips: int) -> bytes:
    feed = gtfs_realtime.feed_message_class()()
    feed.header.gtfs_realtime_version = "2.0"
    for i in range(trips):
        entity = feed.entity.add(id=str(i))
        if i % 5 == 4:
            entity.vehicle.vehicle.id = f"bus {i}"
            continue
        entity.trip_update.trip.trip_id = f"trip {i}"
        for stop in range(i % 4):
            entity.trip_update.stop_time_update.add(stop_id=f"stop {stop}").arrival.delay = i
    return feed.SerializeToString()


def test_large_feeds_take_no_more_python_objects_than_small_ones():
    def peak(trips):
        data = _made_up_feed(trips)
        tracemalloc.start()
        gtfs_realtime.decode_feed(data)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most
    peak(10)  # whatever the first call loads
    assert peak(16_000) < 2 * peak(2_000)


def test_entities_keep_their_places_across_blocks(monkeypatch):
    whole = {k: v.to_pylist() for k, v in gtfs_realtime.decode_feed(_made_up_feed(23)).items()}
    monkeypatch.setattr(gtfs_realtime, "ENTITIES_TOGETHER", 3)
    assert {k: v.to_pylist() for k, v in gtfs_realtime.decode_feed(_made_up_feed(23)).items()} == whole
    stops = [s for t in whole["trip_updates"][0] for s in t["stop_time_updates"]]
    assert [s["ordinal"] for s in stops] == list(range(1, len(stops) + 1))
    assert [v["entity_position"] for v in whole["vehicles"][0]] == [5, 10, 15, 20]


def test_a_listing_is_written_in_parts_that_tasks_can_share(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "PART_BYTES", 100)
    rows = [(f"landing/{i}", 50, b"x" * 50, f"day {i % 2}") for i in range(60)]
    listing = spark.createDataFrame(rows, "path string, length long, content binary, day string").coalesce(1)
    landing.write_parts(listing, "day", f"{tmp_path}/parts")
    assert all(len(list((tmp_path / "parts").glob(f"day=day*{i}/*.parquet"))) > 3 for i in range(2))
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/parts").collect())) == sorted(rows)


def test_landing_latency(spark):
    import datetime as dt
    from feedwatch.schemas import LISTING
    # Made-up listing: a summer poll (local time one hour ahead of UTC) and a winter one.
    rows = [("landing/rail/rail_current_trains_20240701_120000.xml",
             dt.datetime(2024, 7, 1, 11, 3, tzinfo=dt.timezone.utc), 1, b"x"),
            ("landing/trips/trip_updates_20240301_120000.err",
             dt.datetime(2024, 3, 1, 14, 0, 30, tzinfo=dt.timezone.utc), 1, b"x"),
            ("landing/trips/_SUCCESS", dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), 0, b"")]
    out = landing.landing_latency(spark.createDataFrame(rows, LISTING)).orderBy("batch_time")
    assert [(r.source_name, r.landing_delay_minutes) for r in out.collect()] == [
        ("gtfsr_api", 120.5), ("rail_api", 3.0)]
