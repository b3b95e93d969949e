"""Repair of stored polls that failed or lost rows, from their archived payloads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import POLL_KEY, RAIL_ENDPOINT, RAIL_SOURCE, TRIP_ENDPOINT, TRIP_SOURCE
from ..session import new_run_dir
from ..sources import landing
from ..tables import written
from .ingest import suite_checks, train_rows, update_rows
from .ledger import DecodedPolls
from .store import TableStore


def poll_states(store: TableStore) -> DataFrame:
    """The ledger rows of both feeds with ``stored_rows``, their facts, and ``state``.

    ``superseded``: another row of the same poll takes precedence, a success
    before a failure and then the higher id.  ``intact``: a success with as many
    facts as it counts.  Otherwise ``broken``.
    """
    feed = F.struct("source_name", "endpoint_name")
    batches = store.read("batches").where(feed.isin(
        F.struct(F.lit(RAIL_SOURCE), F.lit(RAIL_ENDPOINT)), F.struct(F.lit(TRIP_SOURCE), F.lit(TRIP_ENDPOINT))))
    facts = [store.read(table).groupBy("batch_id").agg(F.count("*").alias("stored_rows"))
             .withColumn("source_name", F.lit(source)) for table, source in (("trains", RAIL_SOURCE),
                                                                             ("updates", TRIP_SOURCE))]
    success = F.coalesce(F.col("status") == "success", F.lit(False))
    first = F.row_number().over(Window.partitionBy(*POLL_KEY).orderBy(success.desc(), F.desc("batch_id"))) == 1
    counted = (batches.join(facts[0].unionByName(facts[1]), ["batch_id", "source_name"], "left")
               .withColumn("stored_rows", F.coalesce("stored_rows", F.lit(0)).cast("bigint")))
    return counted.withColumn("state", F.when(~first, "superseded")
                              .when(success & (F.col("record_count") == F.col("stored_rows")), "intact")
                              .otherwise("broken"))


def repair_polls(store: TableStore, archive: DataFrame, run_id: str | None = None) -> DataFrame:
    """Reload broken polls of the store from the payload listing ``archive``; returns each poll's outcome.

    A poll is reloaded from the first of its archived files, by path, that can be
    read.  Its facts and checks are replaced and its ledger row becomes a
    success; all other rows stay as they are, and a second repair finds nothing to
    do.  Everything changes at once, when the run is committed.
    """
    spark, run_id = store.spark, run_id or f"repair-{uuid.uuid4().hex}"
    folder = new_run_dir(spark, "repair")
    before = written(poll_states(store.refresh()), f"{folder}/states")
    broken = before.where("state = 'broken'")
    files = landing.poll_files(archive.withColumn("content", F.lit(None).cast("binary")))
    wanted = written(files.join(broken, POLL_KEY, "left_semi").select(F.col("raw_file_path").alias("path")),
                     f"{folder}/files")
    decoded = DecodedPolls(landing.only_files(archive, wanted), copies=True)
    readable = (decoded.outcomes().where("status = 'success'").groupBy(*POLL_KEY)
                .agg(F.min(F.struct("landed_path", "record_count")).alias("found")))
    ledger = written(
        broken.drop("raw_file_path", "record_count", "status", "error_message", "stored_rows", "state")
        .join(readable, POLL_KEY)
        .select("*", F.col("found.landed_path").alias("raw_file_path"), "found.record_count",
                F.lit("success").alias("status"), F.lit(None).cast("string").alias("error_message")).drop("found"),
        f"{folder}/ledger")
    polls = [row.batch_id for row in ledger.select("batch_id").collect()]
    if polls:
        chosen, now = decoded.only(ledger.select("raw_file_path")), F.localtimestamp()
        store.write("batches", ledger, run_id, commit=False)
        store.write("trains", train_rows(chosen, ledger, now), run_id, commit=False)
        store.write("updates", update_rows(chosen, ledger, now), run_id, commit=False)
        checks = suite_checks(ledger, store.read_run("trains", run_id), store.read_run("updates", run_id))
        store.write("checks", checks.withColumn("created_at", now), run_id, commit=False)
        store.commit(run_id, polls)
    decoded.delete()
    after = poll_states(store.refresh()).select("batch_id", "record_count", "stored_rows")
    reloaded = F.col("reloaded").isNotNull()
    outcome = (F.when(F.col("state") != "broken", F.col("state")).when(reloaded, "reloaded").otherwise("no_payload"))
    return (before.select("batch_id", *POLL_KEY, "state").join(after, "batch_id")
            .join(ledger.select("batch_id", F.lit(True).alias("reloaded")), "batch_id", "left")
            .select("batch_id", *POLL_KEY, outcome.alias("outcome"), "record_count", "stored_rows"))
