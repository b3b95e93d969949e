"""The poll ledger: outcomes of landed polls, ids, failed polls and incremental merges.

One ledger row per distinct poll (source_name, endpoint_name, batch_time).
A poll fails when its fetch failed (.err), its payload is empty or it does
not decode; an empty but well-formed feed is a success with 0 records.
"""

from __future__ import annotations

from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ids import consecutive_ids
from ..schemas import POLL_KEY, RAIL_SOURCE, TRIP_SOURCE
from ..session import new_run_dir, together
from ..sources import gtfs_realtime, landing, rail_xml
from ..tables import written
from .exports import archive_location

OUTCOME_COLUMNS = [*POLL_KEY, "landed_path", "status", "record_count", "error_message"]
LEDGER_COLUMNS = ["batch_id", *POLL_KEY, "raw_file_path", "processed_file_path",
                  "record_count", "status", "error_message"]


class DecodedPolls:
    """Both feeds' distinct polls of a listing, decoded once and written to the shared folder.

    ``rail`` has one row per rail poll with ``records`` and ``error``;
    ``trips`` one row per trip poll with the nested GTFS-Realtime entities
    and ``decode_error``.  Copies of one poll are reduced to one first, unless ``copies`` is set.
    """

    def __init__(self, listing: DataFrame, feeds: tuple[str, ...] = (RAIL_SOURCE, TRIP_SOURCE),
                 copies: bool = False):
        self.spark = listing.sparkSession
        self.folder = new_run_dir(self.spark, "decoded")
        polls = landing.scan_landed_files(listing if copies else landing.distinct_listing(listing))
        rail = rail_xml.parse_rail_payloads(landing.feed_payloads(polls, RAIL_SOURCE))
        trips = gtfs_realtime.decode_gtfs_payloads(landing.feed_payloads(polls, TRIP_SOURCE))
        self.rail, self.trips = together(lambda: self._once(rail, "rail", RAIL_SOURCE in feeds),
                                         lambda: self._once(trips, "trips", TRIP_SOURCE in feeds))

    def _once(self, decoded: DataFrame, name: str, wanted: bool) -> DataFrame:
        return written(decoded, f"{self.folder}/{name}") if wanted else decoded.where(F.lit(False))

    def only(self, paths: DataFrame) -> "DecodedPolls":
        """These polls, but just those from the files ``raw_file_path`` in ``paths``."""
        some = copy(self)
        some.rail, some.trips = (polls.join(paths, "raw_file_path", "left_semi") for polls in (self.rail, self.trips))
        return some

    def delete(self) -> None:
        """Delete the written polls; nothing derived from them can be computed after that."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    def outcomes(self) -> DataFrame:
        """Per poll: landed_path, status, record_count (0 when failed) and error_message."""
        rail_error = F.col("error")
        rail = self.rail.select(
            *POLL_KEY, F.col("raw_file_path").alias("landed_path"),
            _status(rail_error),
            F.when(rail_error.isNull(), F.size("records")).otherwise(0).cast("bigint")
            .alias("record_count"),
            rail_error.alias("error_message"))
        trip_error = F.coalesce("fetch_error", "decode_error")
        trips = self.trips.select(
            *POLL_KEY, F.col("raw_file_path").alias("landed_path"),
            _status(trip_error),
            F.when(trip_error.isNull(), gtfs_realtime.record_count(self.trips)).otherwise(0)
            .cast("bigint").alias("record_count"),
            trip_error.alias("error_message"))
        return rail.unionByName(trips)


def _status(error: Column) -> Column:
    return F.when(error.isNull(), F.lit("success")).otherwise(F.lit("failed")).alias("status")


def assign_ledger(outcomes: DataFrame, existing: DataFrame | None = None, base_id: int = 0,
                  archive_root: str | None = None,
                  processed: Column | None = None) -> DataFrame:
    """Ledger rows for polls not yet recorded, with ids above ``base_id``.

    A poll is recorded when ``existing`` has a row with its source, endpoint
    and time, whatever that row's status.  New ids rise with (batch_time,
    source_name, endpoint_name).  raw_file_path is the archive folder with a
    successful poll's payload, NULL for a failed one or without an archive.
    """
    new = outcomes
    if existing is not None:
        # New polls span a short time; only ledger rows inside that span can
        # match, and the bounds reach the Parquet scan of the ledger.
        lo, hi = outcomes.agg(F.min("batch_time"), F.max("batch_time")).first()
        recorded = existing.select(*POLL_KEY)
        if lo is not None:
            recorded = recorded.filter(F.col("batch_time").between(
                *(F.lit(str(t)).cast("timestamp_ntz") for t in (lo, hi))))
        new = new.join(recorded.distinct(), POLL_KEY, "left_anti")
    ok = F.col("status") == "success"
    archived = F.lit(None) if archive_root is None else archive_location(archive_root)
    shaped = new.select(
        *POLL_KEY,
        F.when(ok, archived).cast("string").alias("raw_file_path"),
        F.when(ok, processed if processed is not None else F.lit(None)).cast("string")
        .alias("processed_file_path"),
        "record_count", "status", "error_message", "landed_path")
    return consecutive_ids(shaped, ["batch_time", "source_name", "endpoint_name"],
                           F.to_date("batch_time"), base_id, "batch_id").select(*LEDGER_COLUMNS, "landed_path")


def failed_polls(outcomes: DataFrame) -> DataFrame:
    """Failed polls as ledger rows: count 0, no paths, the error text."""
    return (outcomes.filter(F.col("status") == "failed")
            .select(*POLL_KEY, "status", F.lit(0).cast("bigint").alias("record_count"),
                    F.lit(None).cast("string").alias("raw_file_path"),
                    F.lit(None).cast("string").alias("processed_file_path"),
                    "error_message"))
