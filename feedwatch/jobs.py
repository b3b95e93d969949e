"""Runnable jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder of Parquet tables named ``<table>.parquet``: the
stored ``batches``, ``trains``, ``updates`` and ``checks`` tables and the
``landed_files`` listing of raw poll files.  Jobs that write (stores,
archives, CSV exports, stream state) write under a fresh folder inside the
session's ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.ids import POSITION_BITS
from .operators import cleaning, delays, monitoring, quality, reports
from .plans import alerts, daily, exports, ingest, publication, repair
from .plans import ledger as ledger_plan
from .plans.store import TableStore
from .schemas import POLL_KEY, RAIL_SOURCE, TABLES, TRAIN_FIELDS, TRIP_SOURCE, UPDATE_FIELDS
from .session import new_run_dir
from .sources import gtfs_realtime, landing, rail_xml
from .tables import read_table

AS_OF_CONF = "feedwatch.as_of"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _as_of(spark: SparkSession, as_of):
    """The reporting moment: the argument, else the ``feedwatch.as_of`` setting, else now."""
    if as_of is not None:
        return as_of
    return spark.conf.get(AS_OF_CONF, None)


# Ledger and check listings.

def ingestion_batch_summary(spark, tables_dir):
    return reports.ingestion_batch_summary(_t(spark, tables_dir, "batches"))


def quality_check_summary(spark, tables_dir):
    return reports.quality_check_summary(_t(spark, tables_dir, "checks"))


def batch_record_trend(spark, tables_dir):
    return reports.batch_record_trend(_t(spark, tables_dir, "batches"))


def train_snapshot_detail(spark, tables_dir):
    return reports.train_snapshot_detail(_t(spark, tables_dir, "trains"))


def missing_coordinate_records(spark, tables_dir):
    return reports.missing_coordinate_records(_t(spark, tables_dir, "trains"))


def duplicate_train_codes(spark, tables_dir):
    return reports.duplicate_train_codes(_t(spark, tables_dir, "trains"))


def trip_batch_summary(spark, tables_dir):
    return reports.trip_batch_summary(_t(spark, tables_dir, "batches"))


def trip_quality_summary(spark, tables_dir):
    return reports.trip_quality_summary(_t(spark, tables_dir, "checks"))


def trip_update_detail(spark, tables_dir):
    return reports.trip_update_detail(_t(spark, tables_dir, "updates"))


def missing_trip_records(spark, tables_dir):
    return reports.missing_trip_records(_t(spark, tables_dir, "updates"))


def duplicate_trip_stop_times(spark, tables_dir):
    return reports.duplicate_trip_stop_times(_t(spark, tables_dir, "updates"))


def combined_batch_monitor(spark, tables_dir):
    return reports.combined_batch_monitor(_t(spark, tables_dir, "batches"))


def dashboard_rail_batch_trend(spark, tables_dir):
    return reports.dashboard_rail_batch_trend(_t(spark, tables_dir, "batches"))


def dashboard_combined_batch_trend(spark, tables_dir):
    return reports.dashboard_combined_batch_trend(_t(spark, tables_dir, "batches"))


def dashboard_quality_timeline(spark, tables_dir):
    return reports.dashboard_quality_timeline(_t(spark, tables_dir, "checks"),
                                              _t(spark, tables_dir, "batches"))


# Delay statistics.

def trip_delay_by_route(spark, tables_dir):
    return delays.delay_by_route(_t(spark, tables_dir, "updates"))


def trip_delay_by_stop(spark, tables_dir):
    return delays.delay_by_stop(_t(spark, tables_dir, "updates"))


def dashboard_route_delay_rank(spark, tables_dir):
    return delays.route_delay_rank(_t(spark, tables_dir, "updates"))


def dashboard_stop_delay_rank(spark, tables_dir):
    return delays.stop_delay_rank(_t(spark, tables_dir, "updates"))


def dashboard_trip_quality_flags(spark, tables_dir):
    return delays.trip_quality_flags(_t(spark, tables_dir, "updates"))


def route_delay_by_hour(spark, tables_dir):
    return delays.route_delay_by_hour(_t(spark, tables_dir, "updates"))


def route_delay_percentiles(spark, tables_dir):
    return delays.route_delay_percentiles(_t(spark, tables_dir, "updates"))


def approx_distinct_trips_per_route(spark, tables_dir):
    return delays.approx_distinct_trips_per_route(_t(spark, tables_dir, "updates"))


def latest_stop_estimates(spark, tables_dir):
    """The latest-estimate state table, upserted micro-batch by micro-batch from the updates."""
    from .streaming import monitors
    root, checkpoint = _stream_dirs(spark, "estimates")
    monitors.start_latest_estimates(_table_stream(spark, tables_dir, "updates"), f"{root}/state",
                                    checkpoint).awaitTermination()
    return monitors.latest_estimates_result(spark, f"{root}/state")


def route_delay_latest_estimates(spark, tables_dir):
    return delays.route_delay_latest_estimates(_t(spark, tables_dir, "updates"))


def arrival_prediction_error(spark, tables_dir):
    return delays.arrival_prediction_error(_t(spark, tables_dir, "minute_updates"))


def headway_regularity(spark, tables_dir):
    return delays.headway_regularity(_t(spark, tables_dir, "minute_updates"))


def delay_gain_by_segment(spark, tables_dir):
    return delays.delay_gain_by_segment(_t(spark, tables_dir, "minute_updates"))


def feed_content_changes(spark, tables_dir):
    return delays.feed_content_changes(_t(spark, tables_dir, "minute_updates"))


def trip_cancellations(spark, tables_dir):
    """Cancelled and added trips by the final report of each, over the distinct landed polls."""
    decoded = ledger_plan.DecodedPolls(_listing(spark, tables_dir), (TRIP_SOURCE,))
    return delays.trip_cancellations(gtfs_realtime.trip_reports(decoded.trips))


def train_lateness(spark, tables_dir):
    return delays.train_lateness(_t(spark, tables_dir, "trains"))


def route_delay_under_alert(spark, tables_dir):
    """Route delays with and without a service alert in force, over the landed alert polls."""
    decoded = alerts.decoded_alerts(_t(spark, tables_dir, "alert_files"))
    return delays.route_delay_under_alert(_t(spark, tables_dir, "updates"), decoded.where("decode_error is null"),
                                          gtfs_realtime.alert_rows(decoded))


# Monitoring.

def latest_quality_status(spark, tables_dir):
    return monitoring.latest_quality_status(_t(spark, tables_dir, "batches"),
                                            _t(spark, tables_dir, "checks"))


def poll_health_score(spark, tables_dir):
    return monitoring.poll_health_score(_t(spark, tables_dir, "batches"),
                                        _t(spark, tables_dir, "checks"))


def latest_ingestion_freshness(spark, tables_dir, as_of=None):
    return monitoring.latest_ingestion_freshness(_t(spark, tables_dir, "batches"),
                                                 _as_of(spark, as_of))


def batch_volume_anomaly(spark, tables_dir):
    return monitoring.batch_volume_anomaly(_t(spark, tables_dir, "batches"))


def operational_monitoring_summary(spark, tables_dir, as_of=None):
    return monitoring.operational_monitoring_summary(
        _t(spark, tables_dir, "batches"), _t(spark, tables_dir, "checks"), _as_of(spark, as_of))


def dashboard_overview_kpis(spark, tables_dir):
    return monitoring.dashboard_overview_kpis(_t(spark, tables_dir, "batches"))


def dashboard_source_summary(spark, tables_dir):
    return monitoring.dashboard_source_summary(_t(spark, tables_dir, "batches"))


def dashboard_quality_issue_summary(spark, tables_dir):
    return monitoring.dashboard_quality_issue_summary(_t(spark, tables_dir, "checks"))


def daily_feed_availability(spark, tables_dir):
    return monitoring.daily_feed_availability(_t(spark, tables_dir, "batches"))


def feed_outage_gaps(spark, tables_dir):
    return monitoring.feed_outage_gaps(_t(spark, tables_dir, "batches"))


def reconcile_ledger_counts(spark, tables_dir):
    return monitoring.reconcile_ledger_counts(
        _t(spark, tables_dir, "batches"), _t(spark, tables_dir, "trains"),
        _t(spark, tables_dir, "updates"), _t(spark, tables_dir, "checks"))


# Checks over the stored facts.

def check_total_rows(spark, tables_dir):
    return quality.check_total_rows(_t(spark, tables_dir, "batches"),
                                    _t(spark, tables_dir, "trains"),
                                    _t(spark, tables_dir, "updates"))


def check_empty_batch(spark, tables_dir):
    return quality.check_empty_batch(_t(spark, tables_dir, "batches"),
                                     _t(spark, tables_dir, "trains"),
                                     _t(spark, tables_dir, "updates"))


def _rail_check(fn):
    def job(spark, tables_dir):
        return fn(_t(spark, tables_dir, "batches"), _t(spark, tables_dir, "trains"))
    job.__doc__ = fn.__doc__
    return job


def _trip_check(fn):
    def job(spark, tables_dir):
        return fn(_t(spark, tables_dir, "batches"), _t(spark, tables_dir, "updates"))
    job.__doc__ = fn.__doc__
    return job


check_missing_train_code = _rail_check(quality.check_missing_train_code)
check_duplicate_train_code = _rail_check(quality.check_duplicate_train_code)
check_missing_train_latitude = _rail_check(quality.check_missing_train_latitude)
check_missing_train_longitude = _rail_check(quality.check_missing_train_longitude)
check_train_status = _rail_check(quality.check_train_status)
check_missing_trip_fields = _trip_check(quality.check_missing_trip_fields)
check_duplicate_trip_stop_time = _trip_check(quality.check_duplicate_trip_stop_time)


# Jobs over the landed poll files.  Writing jobs put their tables, archives and
# exports in a fresh folder under the session's shared folder.


def _listing(spark, tables_dir):
    return _t(spark, tables_dir, "landed_files")


def _files(spark, tables_dir, source):
    return landing.feed_payloads(landing.scan_landed_files(_listing(spark, tables_dir)), source)


def scan_landed_files(spark, tables_dir):
    return landing.scan_landed_files(_listing(spark, tables_dir))


def landing_latency(spark, tables_dir):
    """Minutes between each poll file's poll time and its landing time."""
    return landing.landing_latency(_listing(spark, tables_dir))


def poll_size_outliers(spark, tables_dir):
    """Payload sizes of landed polls against their feed's recent median."""
    listing = _listing(spark, tables_dir).withColumn("content", F.lit(None).cast("binary"))
    files = landing.poll_files(listing).where(~F.col("raw_file_path").endswith(".err"))
    sizes = _listing(spark, tables_dir).select(F.col("path").alias("raw_file_path"),
                                               F.col("length").alias("payload_bytes"))
    return monitoring.poll_size_outliers(files.join(sizes, "raw_file_path"))


def decode_rail_xml(spark, tables_dir):
    return rail_xml.decode_rail_xml(_files(spark, tables_dir, RAIL_SOURCE))


def _decoded_trip_files(spark, tables_dir):
    return gtfs_realtime.decode_gtfs_payloads(_files(spark, tables_dir, TRIP_SOURCE))


def decode_trip_updates(spark, tables_dir):
    rows = gtfs_realtime.trip_update_rows(_decoded_trip_files(spark, tables_dir))
    return rows.select("raw_file_path", "batch_time", "entity_position", "update_position",
                       *UPDATE_FIELDS)


VEHICLE_COLUMNS = ["entity_id", "trip_id", "route_id", "vehicle_id", "latitude", "longitude",
                   "timestamp_utc"]


def decode_vehicle_positions(spark, tables_dir):
    rows = gtfs_realtime.vehicle_rows(_decoded_trip_files(spark, tables_dir))
    return rows.select("raw_file_path", "batch_time", "entity_position", *VEHICLE_COLUMNS)


def vehicle_position_jumps(spark, tables_dir):
    """Implausible jumps between consecutive positions of a vehicle, over all landed polls."""
    decoded = ledger_plan.DecodedPolls(_listing(spark, tables_dir), (TRIP_SOURCE,))
    return monitoring.vehicle_position_jumps(gtfs_realtime.vehicle_rows(decoded.trips))


def vehicle_id_reuse(spark, tables_dir):
    """Vehicle ids reported on several trips in one poll, over the distinct landed polls."""
    decoded = ledger_plan.DecodedPolls(_listing(spark, tables_dir), (TRIP_SOURCE,))
    return monitoring.vehicle_id_reuse(gtfs_realtime.vehicle_rows(decoded.trips))


def feed_header_summary(spark, tables_dir):
    return gtfs_realtime.feed_header_rows(_decoded_trip_files(spark, tables_dir))


def standardise_train_fields(spark, tables_dir):
    recs = decode_rail_xml(spark, tables_dir)
    return cleaning.standardise_train_fields(recs).select("raw_file_path", "position", "fields")


def conform_train_columns(spark, tables_dir):
    return cleaning.conform_train_columns(standardise_train_fields(spark, tables_dir))


def coerce_train_coordinates(spark, tables_dir):
    return cleaning.coerce_train_coordinates(conform_train_columns(spark, tables_dir))


def stamp_batch_rows(spark, tables_dir):
    decoded = ledger_plan.DecodedPolls(_listing(spark, tables_dir))
    ledger = ledger_plan.assign_ledger(decoded.outcomes())
    typed = cleaning.store_train_coordinates(ingest.rail_text_rows(decoded))
    stamped = cleaning.stamp_batch_rows(typed, ledger)
    return stamped.select("batch_id", "batch_time", "position", "train_status", "train_latitude",
                          "train_longitude", "train_code", "train_date", "public_message",
                          "direction")


def _raw_rail(spark, tables_dir):
    """Readable rail polls (one per batch_time) and their standardised raw records."""
    decoded = ledger_plan.DecodedPolls(_listing(spark, tables_dir), (RAIL_SOURCE,))
    polls = decoded.rail.filter(F.col("error").isNull()).select("batch_time")
    return polls, ingest.rail_raw_records(decoded)


def raw_train_quality_suite(spark, tables_dir):
    return quality.raw_train_quality_suite(*_raw_rail(spark, tables_dir))


def check_required_train_fields(spark, tables_dir):
    return quality.check_required_train_fields(*_raw_rail(spark, tables_dir))


def check_raw_train_coordinates(spark, tables_dir):
    return quality.check_raw_train_coordinates(*_raw_rail(spark, tables_dir))


def validate_rail_polls(spark, tables_dir):
    """Dry run: check log of readable rail polls; CSVs and an error report, no tables."""
    root = new_run_dir(spark, "validate")
    return ingest.validate_polls(spark, _listing(spark, tables_dir), root)


def assign_batch_ledger(spark, tables_dir):
    """A fresh ledger for the landed polls, written to a new store and read back."""
    root = new_run_dir(spark, "ledger")
    exports.archive_payloads(spark, _listing(spark, tables_dir), ingest.IngestLayout(root).archive)
    decoded = ledger_plan.DecodedPolls(_listing(spark, tables_dir))
    ledger = ledger_plan.assign_ledger(decoded.outcomes(),
                                       archive_root=ingest.IngestLayout(root).archive)
    store = TableStore(spark, ingest.IngestLayout(root).tables).declare()
    store.write("batches", ledger.withColumn("created_at", F.localtimestamp()), "batch")
    return store.read("batches").select(*ledger_plan.LEDGER_COLUMNS)


def record_failed_polls(spark, tables_dir):
    """Failed polls as ledger rows; their raw files are kept in a quarantine archive."""
    root = new_run_dir(spark, "failed")
    listing = _listing(spark, tables_dir)
    decoded = ledger_plan.DecodedPolls(listing)
    failed = ledger_plan.failed_polls(decoded.outcomes())
    quarantined = listing.join(
        decoded.outcomes().filter(F.col("status") == "failed")
        .select(F.col("landed_path").alias("path")), "path", "left_semi")
    exports.archive_payloads(spark, quarantined, f"{root}/quarantine")
    return failed


def append_new_polls(spark, tables_dir):
    """Merge landed polls into a copy of the stored ledger; return the appended ledger rows."""
    root = new_run_dir(spark, "append")
    store = TableStore(spark, ingest.IngestLayout(root).tables).declare()
    store.write("batches", _t(spark, tables_dir, "batches"), "existing")
    result = ingest.ingest_polls(spark, _listing(spark, tables_dir), root, run_id="landed")
    return (result.store.read("batches", with_run=True).filter(F.col("run_id") == "landed")
            .select(*POLL_KEY, "status", "record_count", "batch_id"))


def append_fact_tables(spark, tables_dir):
    """Append the stored tables into an empty six-table store and summarise what reads back."""
    root = new_run_dir(spark, "store")
    store = TableStore(spark, root).declare()
    store.append("batches", _t(spark, tables_dir, "batches"), "load")
    for name in ("trains", "updates", "checks"):
        rows = _t(spark, tables_dir, name)
        store.append(name, rows.drop(store.id_column(name), "created_at"), "load")
    summaries = []
    for name in TABLES:
        id_col = store.id_column(name)
        summaries.append(store.read(name).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(id_col).alias("distinct_ids"),
            F.count_if(F.col(id_col).isNull()).alias("null_ids"))
            .select(F.lit(name).alias("table_name"), "row_count", "distinct_ids", "null_ids"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def archive_raw_payloads(spark, tables_dir):
    root = new_run_dir(spark, "archive")
    exports.archive_payloads(spark, _listing(spark, tables_dir), root)
    return exports.archive_summary(exports.read_archive(spark, root))


def export_records_csv(spark, tables_dir):
    """Per-poll CSVs of rail records (raw text) and trip rows; rail files read back."""
    root = new_run_dir(spark, "records")
    return ingest.export_records(spark, _listing(spark, tables_dir), root)


def export_quality_csv(spark, tables_dir):
    root = new_run_dir(spark, "checks-csv")
    checks = _t(spark, tables_dir, "checks")
    exports.export_csv(checks.withColumn("batch", F.col("batch_id")), "batch",
                       ingest.CHECK_CSV_COLUMNS, "check_id", root)
    back = exports.read_csv_export(spark, root, ingest.CHECK_CSV_DDL, "batch")
    return back.select(*ingest.CHECK_CSV_COLUMNS)


def _ingest(spark, tables_dir, feeds, label):
    root = new_run_dir(spark, label)
    return ingest.ingest_polls(spark, _listing(spark, tables_dir), root, feeds=feeds,
                               keep_decoded=True)


def ingest_rail_polls(spark, tables_dir):
    """Rail polls into ledger, train snapshots and checks; the stored snapshots read back."""
    root = new_run_dir(spark, "rail")
    result = ingest.ingest_polls(spark, _listing(spark, tables_dir), root, feeds=(RAIL_SOURCE,))
    trains = result.store.read("trains")
    position = (F.col("snapshot_id").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))).cast("int")
    return trains.select("batch_time", position.alias("position"), *TRAIN_FIELDS)


def _written_result(spark, result, rows):
    """Write a job's result rows next to its tables, release the decode, read them back."""
    path = f"{result.layout.root}/result"
    rows.write.mode("errorifexists").parquet(path)
    if result.decoded is not None:
        result.decoded.delete()
    return spark.read.parquet(path)


def ingest_trip_polls(spark, tables_dir):
    """Trip polls into ledger, stop-time updates and checks; the stored rows with positions."""
    result = _ingest(spark, tables_dir, (TRIP_SOURCE,), "trips")
    rows = ingest.update_rows(result.decoded, result.ledger, F.localtimestamp())
    stored = result.store.read("updates").select("trip_update_id")
    return _written_result(spark, result, rows.join(stored, "trip_update_id", "left_semi")
                           .select("batch_time", "entity_position", "update_position",
                                   *UPDATE_FIELDS))


def ingest_vehicle_positions(spark, tables_dir):
    """Vehicle positions into the vehicles table; rows returned with exact float coordinates."""
    result = _ingest(spark, tables_dir, (TRIP_SOURCE,), "vehicles")
    rows = ingest.vehicle_position_rows(result.decoded, result.ledger, F.localtimestamp())
    stored = result.store.read("vehicles").select("vehicle_position_id")
    return _written_result(spark, result, rows.join(stored, "vehicle_position_id", "left_semi")
                           .select("batch_time", "entity_position", "entity_id", "trip_id",
                                   "route_id", "start_time", "start_date", "vehicle_id",
                                   "latitude", "longitude", "timestamp_utc"))


def load_daily_polls(spark, tables_dir):
    """Load the landed polls of each day by a run of its own; what each day added and left in the store."""
    return daily.load_daily_polls(spark, _listing(spark, tables_dir), new_run_dir(spark, "daily"))


def repair_stored_polls(spark, tables_dir):
    """Repair a copy of the stored tables from the archived payloads; each poll's outcome."""
    store = TableStore(spark, new_run_dir(spark, "repair")).declare()
    for name in ("batches", "trains", "updates", "checks"):
        store.write(name, _t(spark, tables_dir, name), "stored", commit=False)
    store.commit("stored")
    return repair.repair_polls(store, _t(spark, tables_dir, "archive_files"))


def ingest_service_alerts(spark, tables_dir):
    """Alert polls into the ledger and the alerts table; the stored rows with their place in the feed."""
    rows = alerts.ingest_alerts(spark, _t(spark, tables_dir, "alert_files"), new_run_dir(spark, "alerts"))
    return rows.select("batch_time", "entity_position", "period_position", "informed_position",
                       *[c for c in TABLES["alerts"].names if c not in ("service_alert_id", "batch_id", "batch_time",
                                                                        "created_at")])


DASHBOARD_TABLES = {job.__name__: job for job in (
    dashboard_overview_kpis, dashboard_source_summary, dashboard_quality_issue_summary, dashboard_route_delay_rank,
    dashboard_stop_delay_rank, dashboard_rail_batch_trend, dashboard_combined_batch_trend,
    dashboard_quality_timeline, dashboard_trip_quality_flags)}


def publish_dashboard_tables(spark, tables_dir):
    """Publish the nine dashboard tables at once; the row count of each, read back."""
    root = new_run_dir(spark, "dashboard")
    publication.publish(spark, {name: job(spark, tables_dir) for name, job in DASHBOARD_TABLES.items()}, root)
    counts = [table.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, table in publication.published(spark, root).items()]
    return reduce(DataFrame.unionByName, counts)


def _suite_job(spark, tables_dir, source, label):
    """A check suite over the stored facts, written with check ids to a fresh checks table."""
    batches = _t(spark, tables_dir, "batches")
    if source == RAIL_SOURCE:
        suite = quality.train_quality_suite(batches, _t(spark, tables_dir, "trains"), ordinal=True)
    else:
        suite = quality.trip_quality_suite(batches, _t(spark, tables_dir, "updates"), ordinal=True)
    store = TableStore(spark, new_run_dir(spark, label)).declare()
    store.write("checks", ingest.with_check_ids(suite).withColumn("created_at", F.localtimestamp()),
                "suite")
    return store.read("checks").select(*quality.CHECK_COLUMNS)


def train_quality_suite(spark, tables_dir):
    return _suite_job(spark, tables_dir, RAIL_SOURCE, "train-checks")


def trip_quality_suite(spark, tables_dir):
    return _suite_job(spark, tables_dir, TRIP_SOURCE, "trip-checks")


# Streaming jobs over the tables folder: each table file is one arrival, read
# by a file-source stream with a checkpoint; the result is read back after
# the stream has processed everything available.

def _stream_dirs(spark, label):
    root = new_run_dir(spark, label)
    return root, f"{root}/checkpoint"


def _table_stream(spark, tables_dir, name):
    """Files of one table in the tables folder, read as a stream.

    The table is a file, or a folder of part files as Spark writes it.
    """
    return spark.readStream.schema(_t(spark, tables_dir, name).schema).parquet(f"{tables_dir}/{name}.parquet*")


def stream_ingest_polls(spark, tables_dir):
    """Ingest the landed files as a stream; per poll: outcome, fact and check rows."""
    from .streaming import ingest as stream_ingest
    root, checkpoint = _stream_dirs(spark, "stream-ingest")
    stream = stream_ingest.listing_stream(spark, f"{tables_dir}/landed_files.parquet*", 1)
    stream_ingest.start_stream_ingest(stream, root, checkpoint).awaitTermination()
    return stream_ingest.ingest_report(spark, root)


def streaming_route_delay(spark, tables_dir):
    from .streaming import monitors
    root, checkpoint = _stream_dirs(spark, "stream-delay")
    updates = _table_stream(spark, tables_dir, "updates")
    monitors.start_route_delay(updates, f"{root}/result", checkpoint).awaitTermination()
    return monitors.route_delay_result(spark, f"{root}/result")


def streaming_feed_freshness(spark, tables_dir, as_of=None):
    from .streaming import monitors
    root, checkpoint = _stream_dirs(spark, "stream-fresh")
    batches = _table_stream(spark, tables_dir, "batches")
    monitors.start_feed_freshness(batches, f"{root}/result", checkpoint).awaitTermination()
    return monitors.feed_freshness_result(spark, f"{root}/result", _as_of(spark, as_of))


def streaming_volume_anomaly(spark, tables_dir):
    from .streaming import monitors
    root, checkpoint = _stream_dirs(spark, "stream-volume")
    batches = _table_stream(spark, tables_dir, "batches")
    monitors.start_volume_anomaly(batches, root, checkpoint).awaitTermination()
    return monitors.volume_anomaly_result(spark, root)
