"""Landed poll files: from a binary file listing to one payload row per poll file.

A poll file is named ``<stem>_<yyyyMMdd_HHmmss>.<suffix>``; the stem names the
feed, the stamp is the poll's local time and the suffix is the payload format,
or ``err`` for a failed fetch whose body is the error text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import minutes_between, utc_wall_clock
from ..schemas import (ALERT_ENDPOINT, ALERT_STEM, POLL_KEY, RAIL_ENDPOINT, RAIL_SOURCE, RAIL_STEM,
                       TRIP_ENDPOINT, TRIP_SOURCE, TRIP_STEM)
from ..session import shared_dir

# (stem, payload suffix, source_name, endpoint_name) of each feed.
FEEDS = [(RAIL_STEM, "xml", RAIL_SOURCE, RAIL_ENDPOINT),
         (TRIP_STEM, "pb", TRIP_SOURCE, TRIP_ENDPOINT)]
ALERT_FEED = [(ALERT_STEM, "pb", TRIP_SOURCE, ALERT_ENDPOINT)]
# Up to so many paths are sent to every executor to pick files of a listing.
BROADCAST_PATHS = 200_000
_NAME = r"^([a-z_]+)_([0-9]{8}_[0-9]{6})\.([a-z]+)$"
EMPTY_PAYLOAD = "empty payload"
PART_BYTES = 4_000_000


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """A landing folder as a binary file listing (path, modified_at, length, content).

    Spark's binaryFile source lists files recursively; note that it skips
    zero-byte files, so a zero-byte poll is only seen through a listing table.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select("path", F.col("modificationTime").alias("modified_at"), "length", "content"))


def scan_landed_files(listing: DataFrame, feeds: list[tuple] = FEEDS) -> DataFrame:
    """One payload row per poll file of a listing; other files are ignored.

    Columns: source_name, endpoint_name, batch_time, raw_file_path, payload
    (NULL for .err files) and fetch_error (the .err text, or 'empty payload'
    for a zero-byte payload file).
    """
    return poll_files(listing, feeds).drop("content")


def stamp_time(stamp: F.Column) -> F.Column:
    """``yyyyMMdd_HHmmss`` as local wall-clock TIMESTAMP_NTZ, NULL when not a valid time.

    Built from the digits, so no session time zone (and no daylight-saving
    gap) is involved.
    """
    def part(start: int, length: int) -> F.Column:
        return F.substring(stamp, start, length).try_cast("int")
    return F.when(stamp.rlike(r"^[0-9]{8}_[0-9]{6}$"),
                  F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(10, 2),
                                           part(12, 2), part(14, 2)))


def _poll_key(name: F.Column, feeds: list[tuple] = FEEDS) -> list[F.Column]:
    """source_name, endpoint_name, batch_time, _suffix and _feed (recognised) from a file name."""
    stem = F.regexp_extract(name, _NAME, 1)
    stamp = F.regexp_extract(name, _NAME, 2)
    suffix = F.regexp_extract(name, _NAME, 3)
    source = F.lit(None).cast("string")
    endpoint = F.lit(None).cast("string")
    recognised = F.lit(False)
    for feed_stem, payload_suffix, src, ep in feeds:
        is_feed = (stem == feed_stem) & suffix.isin(payload_suffix, "err")
        source = F.when(is_feed, F.lit(src)).otherwise(source)
        endpoint = F.when(is_feed, F.lit(ep)).otherwise(endpoint)
        recognised = recognised | is_feed
    batch_time = stamp_time(stamp)
    return [source.alias("source_name"), endpoint.alias("endpoint_name"),
            batch_time.alias("batch_time"), suffix.alias("_suffix"),
            (recognised & batch_time.isNotNull()).alias("_feed")]


def poll_files(listing: DataFrame, feeds: list[tuple] = FEEDS) -> DataFrame:
    """scan_landed_files plus ``content``, the file's bytes whatever its kind."""
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    keyed = listing.select("path", "length", "content", *_poll_key(name, feeds)).filter(F.col("_feed"))
    is_err = F.col("_suffix") == "err"
    fetch_error = (F.when(is_err, F.make_valid_utf8(F.col("content").cast("string")))
                   .when(F.col("length") == 0, F.lit(EMPTY_PAYLOAD)))
    return keyed.select("source_name", "endpoint_name", "batch_time",
                        F.col("path").alias("raw_file_path"),
                        F.when(~is_err, F.col("content")).alias("payload"),
                        fetch_error.alias("fetch_error"), "content")


def distinct_listing(listing: DataFrame, feeds: list[tuple] = FEEDS) -> DataFrame:
    """The listing with one file per poll (source, endpoint, batch_time).

    Of several copies of a poll, a non-empty payload file is preferred over a
    failed fetch (.err) or an empty file, then the smallest path.  The choice
    reads only paths and lengths.  The paths of copies not chosen are written
    first, counted, and sent to every executor, so payload bytes stay where they are
    read; only more than ``BROADCAST_PATHS`` copies are removed by a shuffle.
    """
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    keys = (listing.select("path", "length")
            .select("path", "length", *_poll_key(name, feeds)).filter(F.col("_feed")))
    rank = F.when((F.col("_suffix") == "err") | (F.col("length") == 0), 1).otherwise(0)
    meta = keys.select(*POLL_KEY, "path", rank.alias("_rank"))
    repeated = (meta.groupBy(*POLL_KEY)
                .agg(F.count(F.lit(1)).alias("_copies"),
                     F.min(F.struct("_rank", "path"))["path"].alias("_keep"))
                .filter(F.col("_copies") > 1))
    shared_dir(listing.sparkSession)  # where the checkpoint goes
    rejected = (meta.join(repeated, POLL_KEY).filter(F.col("path") != F.col("_keep"))
                .select("path").checkpoint())
    return listing.join(_if_few(rejected), "path", "left_anti")


def write_parts(listing: DataFrame, key: str, folder: str) -> None:
    """Write the listing with a folder for each value of its column ``key``, in files of some ``PART_BYTES`` of payloads.

    A value's polls can then be read without the others, and by many tasks, however few files held the listing.
    """
    sizes = listing.groupBy(key).agg(F.sum("length").alias("size")).agg(F.max("size"), F.sum("size")).first()
    largest, whole = (1 + (size or 0) // PART_BYTES for size in sizes)
    listing.repartition(whole, F.col(key), F.pmod(F.xxhash64("path"), F.lit(largest))).write.partitionBy(key).parquet(folder)


def only_files(listing: DataFrame, paths: DataFrame) -> DataFrame:
    """The rows of the listing whose ``path`` is in the written table ``paths``."""
    return listing.join(_if_few(paths), "path", "left_semi")


def _if_few(paths: DataFrame) -> DataFrame:
    return F.broadcast(paths) if paths.count() <= BROADCAST_PATHS else paths


def feed_payloads(payloads: DataFrame, source: str) -> DataFrame:
    return payloads.filter(F.col("source_name") == source)


def landing_latency(listing: DataFrame, zone: str = "Europe/Dublin") -> DataFrame:
    """How long each poll file took to land after its poll time.

    The poll time is local wall-clock time in ``zone``; the landing time is
    the file's UTC modification time, shown in the same zone.  Late files
    delay ingestion and freshness, so this is watched per file.
    """
    files = listing.select("path", "modified_at", *_poll_key(
        F.regexp_extract("path", r"([^/]*)$", 1))).filter(F.col("_feed"))
    landed = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(F.col("modified_at")))
    delay = minutes_between(F.col("batch_time"), landed)
    return files.select("source_name", "endpoint_name", "batch_time",
                        F.col("path").alias("raw_file_path"), landed.alias("landed_at"),
                        delay.alias("landing_delay_minutes"))
