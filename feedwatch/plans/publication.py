"""Publishing several tables at once, so that readers never see two publications mixed."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .commits import CommitLog


def publish(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> None:
    """Write ``tables`` to new folders under ``root`` and then make them the current publication.

    One commit switches all of them, and tables that are not named again are gone.
    Readers who have opened the publication before keep reading that one.
    """
    version = uuid.uuid4().hex
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/versions/{version}/{name}")
    CommitLog(spark, f"{root}/publications").append(
        {"version": version, "tables": {name: rows.schema.json() for name, rows in tables.items()}})


def published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the current publication by name; none if nothing was published yet."""
    records = CommitLog(spark, f"{root}/publications").records()
    if not records:
        return {}
    return {name: spark.read.schema(T.StructType.fromJson(json.loads(schema)))
            .parquet(f"{root}/versions/{records[-1]['version']}/{name}")
            for name, schema in records[-1]["tables"].items()}
