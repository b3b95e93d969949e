"""Ingestion, ledger, archive, CSV round trips, validation and streaming on a built landing set."""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile

import pytest
from pyspark.sql import functions as F
from feedwatch.plans import ingest
from feedwatch.schemas import LISTING
from feedwatch.streaming import ingest as stream_ingest
from test_decoders import _feed

# Made-up rail poll: odd values on purpose (comma, quotes, line break, spaces, accents).
RAIL_A = ('<?xml version="1.0"?><Trains xmlns="urn:x">'
          "<Train><TrainStatus>R</TrainStatus><TrainLatitude> 53.1234565 </TrainLatitude>"
          "<TrainLongitude>-6.2</TrainLongitude><TrainCode>A1</TrainCode>"
          '<PublicMessage>late, "very"\nsee  you </PublicMessage><Direction>Nord é</Direction>'
          "</Train>"
          "<Train><trainstatus>x</trainstatus><trainlatitude>n/a</trainlatitude>"
          "<traincode>A1</traincode><direction></direction><Extra>1</Extra></Train>"
          "</Trains>").encode("utf-8")
EMPTY_ROOT = b"<Trains/>"
TRUNCATED = RAIL_A[:60]


def _listing(spark):
    t = dt.datetime(2024, 3, 1, 10, 0, tzinfo=dt.timezone.utc)
    feed = _feed()
    files = [
        ("landing/rail/2024/03/01/rail_current_trains_20240301_100000.xml", RAIL_A),
        ("landing/replay/rail/rail_current_trains_20240301_100000.xml", RAIL_A),
        ("landing/rail/2024/03/01/rail_current_trains_20240301_100500.err", b"timeout\nretry"),
        ("landing/rail/2024/03/01/rail_current_trains_20240301_101000.xml", b""),
        ("landing/rail/2024/03/01/rail_current_trains_20240301_101500.xml", TRUNCATED),
        ("landing/rail/2024/03/01/rail_current_trains_20240301_102000.xml", EMPTY_ROOT),
        ("landing/trips/2024/03/01/trip_updates_20240301_100010.pb", feed),
        ("landing/trips/2024/03/01/trip_updates_20240301_100510.pb", feed[:-7]),
        ("landing/rail/2024/03/01/_SUCCESS", b""),
        ("landing/trips/2024/03/01/.trip_updates_20240301_100010.pb.tmp", b"partial"),
    ]
    rows = [(p, t + dt.timedelta(minutes=i), len(c), c) for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(rows, LISTING), files


@pytest.fixture(scope="module")
def ingested(spark):
    listing, files = _listing(spark)
    root = tempfile.mkdtemp(prefix="feedwatch-ingest-")
    result = ingest.ingest_polls(spark, listing, root)
    return result, listing, files, root


def test_ledger_outcomes(ingested):
    result, *_ = ingested
    ledger = result.store.read("batches").orderBy("batch_id").collect()
    got = [(r.batch_id, r.source_name, r.batch_time.strftime("%H%M%S"), r.status, r.record_count)
           for r in ledger]
    assert got == [(1, "rail_api", "100000", "success", 2),
                   (2, "gtfsr_api", "100010", "success", 3),
                   (3, "rail_api", "100500", "failed", 0),
                   (4, "gtfsr_api", "100510", "failed", 0),
                   (5, "rail_api", "101000", "failed", 0),
                   (6, "rail_api", "101500", "failed", 0),
                   (7, "rail_api", "102000", "success", 0)]
    by_id = {r.batch_id: r for r in ledger}
    assert by_id[3].error_message == "timeout\nretry"
    assert by_id[5].error_message == "empty payload"
    assert all((r.raw_file_path is None) == (r.status == "failed") for r in ledger)
    assert all((r.error_message is None) == (r.status == "success") for r in ledger)


def test_facts_and_checks(ingested):
    result, *_ = ingested
    store = result.store
    trains = store.read("trains").orderBy("snapshot_id").collect()
    import decimal
    assert [(t.batch_id, t.train_code, t.train_status, t.train_latitude, t.direction)
            for t in trains] == [(1, "A1", "R", decimal.Decimal("53.123457"), "Nord é"),
                                 (1, "A1", "x", None, None)]
    assert str(trains[0].train_latitude) == "53.123457"
    assert store.read("updates").count() == 3
    assert store.read("vehicles").count() == 1
    checks = store.read("checks").groupBy("batch_id").count().collect()
    assert {r.batch_id: r["count"] for r in checks} == {1: 6, 2: 5, 7: 2}
    ids = store.read("checks").select("check_id").distinct().count()
    assert ids == store.read("checks").count()
    rail = {r.check_name: (r.issue_count, r.status)
            for r in store.read("checks").filter("batch_id = 1").collect()}
    assert rail["duplicate_train_code"] == (2, "warning")
    assert rail["missing_train_latitude"] == (1, "warning")
    assert rail["unexpected_train_status"] == (1, "warning")


def test_rerun_and_second_run_add_nothing(spark, ingested):
    result, listing, _, root = ingested
    counts = {t: result.store.read(t).count() for t in ("batches", "trains", "updates", "checks")}
    ingest.ingest_polls(spark, listing, root)
    ingest.ingest_polls(spark, listing, root, run_id="again")
    assert {t: result.store.read(t).count() for t in counts} == counts


def test_ledger_leads_to_payloads(spark, ingested):
    result, *_ = ingested
    row = result.store.read("batches").filter("batch_id = 1").first()
    assert {bytes(r.payload) for r in spark.read.parquet(row.raw_file_path).collect()} == {RAIL_A}


def test_records_csv_round_trip(spark):
    listing, _ = _listing(spark)
    root = tempfile.mkdtemp(prefix="feedwatch-csv-")
    back = ingest.export_records(spark, listing, root).orderBy("batch_time", "line").collect()
    first = [r for r in back if r.batch_time.strftime("%H%M%S") == "100000"]
    assert [(r.line, r.train_latitude, r.public_message, r.direction, r.train_date)
            for r in first] == [(1, " 53.1234565 ", 'late, "very"\nsee  you ', "Nord é", None),
                                (2, "n/a", None, None, None)]
    header_only = spark.read.text(f"{root}/rail_api/poll=20240301_102000").collect()
    assert [r.value for r in header_only] == [",".join(ingest.TRAIN_FIELDS)]


def test_stream_matches_batch(spark, ingested):
    result, listing, _, _ = ingested
    root = tempfile.mkdtemp(prefix="feedwatch-stream-")
    landing = f"{root}/landing"
    ordered = listing.withColumn("_half", (F.col("modified_at") >= F.lit(
        dt.datetime(2024, 3, 1, 10, 5, tzinfo=dt.timezone.utc))).cast("int"))
    for half in (0, 1):
        (ordered.filter(F.col("_half") == half).drop("_half").coalesce(1)
         .write.parquet(f"{landing}/arrival={half}"))
    stream = (spark.readStream.option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", "1").schema(LISTING).parquet(landing))
    stream_ingest.start_stream_ingest(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    report = {(r.source_name, r.batch_time): (r.status, r.record_count, r.fact_rows, r.check_rows)
              for r in stream_ingest.ingest_report(spark, f"{root}/out").collect()}
    batch = {(r.source_name, r.batch_time): (r.status, r.record_count)
             for r in result.store.read("batches").collect()}
    assert {k: v[:2] for k, v in report.items()} == batch
    assert all(v[1] == v[2] for v in report.values())
    assert sorted(v[3] for v in report.values()) == [0, 0, 0, 0, 2, 5, 6]


def test_landing_folder_batch_and_stream(spark):
    import os

    from feedwatch.sources import landing
    root = tempfile.mkdtemp(prefix="feedwatch-landing-")
    folder = os.path.join(root, "landing", "rail", "2024", "03", "01")
    os.makedirs(folder)
    # Made-up poll files on disk: two readable polls and a failed fetch.
    files = {"rail_current_trains_20240301_100000.xml": RAIL_A,
             "rail_current_trains_20240301_102000.xml": EMPTY_ROOT,
             "rail_current_trains_20240301_100500.err": b"timeout"}
    for name, content in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(content)
    listing = landing.read_landing(spark, os.path.join(root, "landing"))
    scanned = {r.raw_file_path.split("/")[-1]: r for r in
               landing.scan_landed_files(listing).collect()}
    assert set(scanned) == set(files)
    assert scanned["rail_current_trains_20240301_100500.err"].fetch_error == "timeout"
    stream = stream_ingest.listing_stream(spark, os.path.join(root, "landing"), fmt="binaryFile")
    stream_ingest.start_stream_ingest(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    report = sorted((r.batch_time.strftime("%H%M%S"), r.status, r.record_count, r.check_rows)
                    for r in stream_ingest.ingest_report(spark, f"{root}/out").collect())
    assert report == [("100000", "success", 2, 6), ("100500", "failed", 0, 0),
                      ("102000", "success", 0, 2)]
