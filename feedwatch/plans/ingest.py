"""End-to-end ingestion of landed polls into the table store.

For a listing of landed files: archive every payload, decode each distinct
poll once, give new polls ledger ids, write train snapshots, stop-time
updates and vehicle positions with ids, compute the check suites from the
written facts, export per-poll CSV files, and commit the run.  Readers see
either all of a run or nothing of it, so a stopped run can be repeated, and a
replayed micro-batch that was committed before changes nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import row_id
from ..operators import cleaning, quality
from ..schemas import POLL_KEY, RAIL_SOURCE, TRAIN_FIELDS, TRIP_SOURCE, UPDATE_FIELDS
from ..session import together
from ..sources import gtfs_realtime, rail_xml
from . import exports
from .exports import poll_label
from .ledger import DecodedPolls, assign_ledger
from .store import RUN_COLUMN, TableStore

CHECK_ORDINAL = "check_ordinal"


@dataclass
class IngestLayout:
    """Folders of one ingestion target under ``root``."""
    root: str

    @property
    def tables(self) -> str:
        return f"{self.root}/tables"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def exports(self) -> str:
        return f"{self.root}/exports"


def rail_raw_records(decoded: DecodedPolls) -> DataFrame:
    """Standardised records of readable rail polls: POLL_KEY, position, fields."""
    recs = rail_xml.rail_records(decoded.rail)
    return cleaning.standardise_train_fields(recs.select(*POLL_KEY, "raw_file_path", "position",
                                                         "fields"))


def rail_text_rows(decoded: DecodedPolls) -> DataFrame:
    """The seven train columns as raw text, per record of readable rail polls."""
    return cleaning.conform_train_columns(rail_raw_records(decoded))


def train_rows(decoded: DecodedPolls, ledger: DataFrame, created_at: Column) -> DataFrame:
    """Stored train snapshots of the ledger's successful rail polls."""
    typed = cleaning.store_train_coordinates(rail_text_rows(decoded))
    stamped = cleaning.stamp_batch_rows(typed, ledger.filter(F.col("status") == "success"))
    return stamped.select(row_id(F.col("batch_id"), F.col("position")).alias("snapshot_id"),
                          "batch_id", "position", *TRAIN_FIELDS, "batch_time",
                          created_at.alias("created_at"))


def update_rows(decoded: DecodedPolls, ledger: DataFrame, created_at: Column) -> DataFrame:
    """Stored stop-time updates of the ledger's successful trip polls."""
    flat = gtfs_realtime.trip_update_rows(decoded.trips)
    stamped = cleaning.stamp_batch_rows(flat, ledger.filter(F.col("status") == "success"))
    return stamped.select(row_id(F.col("batch_id"), F.col("ordinal")).alias("trip_update_id"),
                          "batch_id", "entity_position", "update_position", *UPDATE_FIELDS,
                          "batch_time", created_at.alias("created_at"))


def vehicle_position_rows(decoded: DecodedPolls, ledger: DataFrame,
                          created_at: Column) -> DataFrame:
    """Vehicle positions of the ledger's successful trip polls, in the vehicles table's shape."""
    flat = gtfs_realtime.vehicle_rows(decoded.trips)
    stamped = cleaning.stamp_batch_rows(flat, ledger.filter(F.col("status") == "success"))
    return stamped.select(row_id(F.col("batch_id"), F.col("entity_position"))
                          .alias("vehicle_position_id"),
                          "batch_id", "entity_position", "entity_id", "trip_id", "route_id",
                          "start_time", "start_date", "vehicle_id",
                          "latitude", "longitude", "timestamp_utc", "batch_time",
                          created_at.alias("created_at"))


def with_check_ids(checks: DataFrame) -> DataFrame:
    """check_id = batch_id * 2^32 + the check's place among its poll's checks."""
    return checks.withColumn("check_id", row_id(F.col("batch_id"), F.col(CHECK_ORDINAL)))


def suite_checks(ledger: DataFrame, trains: DataFrame, updates: DataFrame) -> DataFrame:
    """Both feeds' check suites for the ledger's polls, with check ids."""
    rail = quality.train_quality_suite(ledger, trains, ordinal=True)
    trips = quality.trip_quality_suite(ledger, updates, ordinal=True)
    return with_check_ids(rail.unionByName(trips))


@dataclass
class IngestResult:
    ledger: DataFrame
    store: TableStore
    layout: IngestLayout
    run_id: str
    decoded: DecodedPolls | None = None


def ingest_polls(spark: SparkSession, listing: DataFrame, root: str, run_id: str | None = None,
                 feeds: tuple[str, ...] = (RAIL_SOURCE, TRIP_SOURCE), exports_on: bool = True,
                 created_at: Column | None = None, keep_decoded: bool = False) -> IngestResult:
    """Ingest a listing of landed files into the store under ``root``.

    Polls already in the store's ledger (same source, endpoint and time) are
    skipped with their facts and checks; new polls get ids above the current
    maximum.  All tables of a run become visible together.  A run that was
    stopped leaves nothing to be seen and can be repeated; one that is committed
    under its ``run_id`` is not done again.  If another run commits first, the
    rows are made anew on top of it.
    """
    run_id = run_id or f"run-{uuid.uuid4().hex}"
    layout = IngestLayout(root.rstrip("/"))
    store = TableStore(spark, layout.tables).declare()
    created = created_at if created_at is not None else F.localtimestamp()
    done = run_id in store.runs()
    decoded = DecodedPolls(listing, feeds) if keep_decoded or not done else None
    try:
        if not done:
            exports.archive_payloads(spark, listing, layout.archive)
            store.run_alone(run_id, lambda: _write_run(store, decoded, feeds, layout, run_id, created, exports_on))
    finally:
        if decoded is not None and not keep_decoded:
            decoded.delete()
    ledger = store.read("batches", with_run=True).filter(F.col(RUN_COLUMN) == run_id).drop(RUN_COLUMN)
    return IngestResult(ledger, store, layout, run_id, decoded if keep_decoded else None)


def _write_run(store: TableStore, decoded: DecodedPolls, feeds: tuple[str, ...], layout: IngestLayout,
               run_id: str, created: Column, exports_on: bool) -> None:
    """Write one run's ledger rows, facts, checks and CSV files, not yet committed."""
    outcomes = decoded.outcomes().filter(F.col("source_name").isin(*feeds))
    processed = F.concat(F.lit(f"{layout.exports}/records/"), F.col("source_name"),
                         F.lit("/poll="), poll_label(F.col("batch_time")))
    ledger = assign_ledger(outcomes, store.read("batches"), store.max_id("batches"), layout.archive,
                           processed if exports_on else None)
    store.write("batches", ledger.withColumn("created_at", created), run_id, commit=False)
    ledger = store.read_run("batches", run_id)  # every write below joins these ids

    facts = {"trains": train_rows(decoded, ledger, created), "updates": update_rows(decoded, ledger, created),
             "vehicles": vehicle_position_rows(decoded, ledger, created)}
    together(*(partial(store.write, name, rows, run_id, commit=False) for name, rows in facts.items()))
    checks = suite_checks(ledger, store.read_run("trains", run_id), store.read_run("updates", run_id))
    store.write("checks", checks.withColumn("created_at", created), run_id, commit=False)
    if exports_on:
        export_poll_csvs(decoded, ledger, store.read_run("checks", run_id), layout)


RAIL_CSV_DDL = ", ".join(f"{c} string" for c in TRAIN_FIELDS)
TRIP_CSV_COLUMNS = UPDATE_FIELDS
TRIP_CSV_DDL = ("entity_id string, trip_id string, route_id string, start_time string, "
                "start_date string, schedule_relationship string, vehicle_id string, "
                "stop_sequence int, stop_id string, arrival_delay_seconds int, "
                "arrival_time_utc bigint, departure_delay_seconds int, departure_time_utc bigint")
CHECK_CSV_COLUMNS = ["check_id", "batch_id", "source_name", "check_name", "issue_count", "status",
                     "details", "batch_time"]
CHECK_CSV_DDL = ("check_id bigint, batch_id bigint, source_name string, check_name string, "
                 "issue_count bigint, status string, details string, batch_time timestamp_ntz")


def export_poll_csvs(decoded: DecodedPolls, ledger: DataFrame, checks: DataFrame,
                     layout: IngestLayout) -> None:
    """Per-poll CSV files of parsed records (raw text) and of check results."""
    ok = ledger.filter(F.col("status") == "success").select(*POLL_KEY)
    rail_polls = ok.filter(F.col("source_name") == RAIL_SOURCE).withColumn(
        "poll", poll_label(F.col("batch_time")))
    trip_polls = ok.filter(F.col("source_name") == TRIP_SOURCE).withColumn(
        "poll", poll_label(F.col("batch_time")))
    rail = rail_text_rows(decoded).join(rail_polls, POLL_KEY)
    trips = gtfs_realtime.trip_update_rows(decoded.trips).join(trip_polls, POLL_KEY)
    together(lambda: exports.export_csv(rail, "poll", TRAIN_FIELDS, "position",
                                        f"{layout.exports}/records/{RAIL_SOURCE}", groups=rail_polls),
             lambda: exports.export_csv(trips, "poll", TRIP_CSV_COLUMNS, "ordinal",
                                        f"{layout.exports}/records/{TRIP_SOURCE}", groups=trip_polls),
             lambda: exports.export_csv(checks.withColumn("batch", F.col("batch_id")), "batch",
                                        CHECK_CSV_COLUMNS, "check_id", f"{layout.exports}/checks"))


def export_records(spark: SparkSession, listing: DataFrame, root: str) -> DataFrame:
    """Per-poll CSV files of readable polls' parsed rows, rail read back with line numbers.

    Rail records keep their raw text (no coordinate parsing); trip polls are
    exported with their flattened stop-time update columns.
    """
    decoded = DecodedPolls(listing)
    rail_polls = (decoded.rail.filter(F.col("error").isNull())
                  .select(*POLL_KEY, poll_label(F.col("batch_time")).alias("poll")))
    rail = rail_text_rows(decoded).withColumn("poll", poll_label(F.col("batch_time")))
    exports.export_csv(rail, "poll", TRAIN_FIELDS, "position", f"{root}/{RAIL_SOURCE}",
                       groups=rail_polls)
    trip_polls = (decoded.trips.filter(F.col("decode_error").isNull())
                  .select(poll_label(F.col("batch_time")).alias("poll")))
    trips = (gtfs_realtime.trip_update_rows(decoded.trips)
             .withColumn("poll", poll_label(F.col("batch_time"))))
    exports.export_csv(trips, "poll", TRIP_CSV_COLUMNS, "ordinal", f"{root}/{TRIP_SOURCE}",
                       groups=trip_polls)
    back = exports.read_csv_export(spark, f"{root}/{RAIL_SOURCE}", RAIL_CSV_DDL, "poll")
    return back.select(F.to_timestamp_ntz(F.col("poll").cast("string"),
                                          F.lit("yyyyMMdd_HHmmss")).alias("batch_time"),
                       F.col("line").cast("int").alias("line"), *TRAIN_FIELDS)


def validate_polls(spark: SparkSession, listing: DataFrame, root: str) -> DataFrame:
    """Dry-run validation of rail polls: check log per readable poll, nothing stored.

    Writes per-poll CSVs of the standardised raw records, with the columns that
    arrived, and of the check log, and an error report of unreadable polls; the run carries on past
    them.  Returns the check log read back from its CSV files.
    """
    decoded = DecodedPolls(listing, (RAIL_SOURCE,))
    readable = decoded.rail.filter(F.col("error").isNull())
    polls = readable.select("batch_time", poll_label(F.col("batch_time")).alias("poll"))
    records = rail_raw_records(decoded)
    exports.export_fields_csv(records.withColumn("poll", poll_label(F.col("batch_time"))), polls,
                              "poll", "position", f"{root}/records", TRAIN_FIELDS)
    log = quality.raw_train_quality_suite(polls, records)
    numbered = log.withColumn("poll", poll_label(F.col("batch_time"))).withColumn(
        "_order", F.xxhash64("check_name"))
    exports.export_csv(numbered, "poll", quality.LOG_COLUMNS, "_order", f"{root}/checks")
    (decoded.rail.filter(F.col("error").isNotNull())
     .select("batch_time", "raw_file_path", "error")
     .write.mode("errorifexists").json(f"{root}/errors"))
    back = exports.read_csv_export(spark, f"{root}/checks", LOG_CSV_DDL, "poll")
    return back.select(*quality.LOG_COLUMNS)


LOG_CSV_DDL = "batch_time timestamp_ntz, check_name string, issue_count bigint, status string"
