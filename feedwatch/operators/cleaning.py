"""Rail record transforms: field names, the seven train columns, coordinates, batch stamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import lenient_decimal, lenient_double
from ..schemas import TRAIN_FIELDS

# Rail feed tags (lower-cased) and the column names they are stored under.
# Other tags keep their lower-cased name.
RAIL_RENAMES = {
    "trainstatus": "train_status",
    "trainlatitude": "train_latitude",
    "trainlongitude": "train_longitude",
    "traincode": "train_code",
    "traindate": "train_date",
    "publicmessage": "public_message",
}


def standardise_train_fields(records: DataFrame, renames: dict[str, str] = RAIL_RENAMES,
                             column: str = "fields") -> DataFrame:
    """Trim and lower-case every key of the field map, then rename the known rail tags.

    Tags differing only in case (or in surrounding spaces) reach here as
    separate keys, in the order of their last occurrence; the last one wins.
    """
    entries = F.map_entries(F.col(column))

    def normalise(e):
        k = F.lower(F.trim(e["key"]))
        renamed = k
        for tag, name in renames.items():
            renamed = F.when(k == tag, F.lit(name)).otherwise(renamed)
        return F.struct(renamed.alias("key"), e["value"].alias("value"))

    normalised = F.transform(entries, normalise)
    # Keep the last entry per key: reverse, drop later duplicates, rebuild.
    deduped = F.map_from_entries(F.reverse(F.aggregate(
        F.reverse(normalised),
        F.array().cast("array<struct<key:string,value:string>>"),
        lambda acc, e: F.when(F.exists(acc, lambda a: a["key"] == e["key"]), acc)
        .otherwise(F.concat(acc, F.array(e))))))
    return records.withColumn(column, deduped)


def conform_train_columns(records: DataFrame, column: str = "fields") -> DataFrame:
    """The seven train columns from the field map, NULL when absent; other fields dropped."""
    keep = [c for c in records.columns if c != column]
    return records.select(*keep, *[F.col(column)[c].alias(c) for c in TRAIN_FIELDS])


def coerce_train_coordinates(rows: DataFrame) -> DataFrame:
    """Latitude and longitude text to doubles; anything but a finite decimal number is NULL."""
    return (rows.withColumn("train_latitude", lenient_double(F.col("train_latitude")))
            .withColumn("train_longitude", lenient_double(F.col("train_longitude"))))


def store_train_coordinates(rows: DataFrame) -> DataFrame:
    """Coordinate text to DECIMAL(10,6), rounded half away from zero from the exact text."""
    return (rows.withColumn("train_latitude", lenient_decimal(F.col("train_latitude")))
            .withColumn("train_longitude", lenient_decimal(F.col("train_longitude"))))


def stamp_batch_rows(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Attach batch_id and batch_time from the ledger row of each record's poll.

    An inner equi-join on (source, endpoint, batch_time): records of polls
    without a ledger row are dropped.  The ledger has one small row per poll.
    """
    key = ["source_name", "endpoint_name", "batch_time"]
    ids = ledger.select(*key, "batch_id")
    return rows.join(ids, key)
