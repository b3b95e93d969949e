"""Continuous ingestion of newly landed poll files.

A file-source stream of the landing listing feeds ``foreachBatch``; each
micro-batch runs the batch ingestion with the stream and the micro-batch
id as its run label.  The stream's checkpoint records which files were processed, the
ledger records which polls are stored,
and a replayed micro-batch that was committed changes nothing, so stopping and
restarting at any point ends with each poll stored once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans import ingest
from ..plans.store import TableStore
from ..schemas import BINARY_FILE, LISTING, POLL_KEY

EPOCH_LABEL = "stream-{}-epoch-{:012d}"


def listing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                   fmt: str = "parquet", glob: str | None = None) -> DataFrame:
    """A stream of landing-listing rows (path, modified_at, length, content) from new files.

    ``fmt='parquet'`` reads listing tables as they are added to the folder
    ``path`` (only names matching ``glob``, when given); ``fmt='binaryFile'``
    reads the landed poll files themselves.
    """
    reader = spark.readStream
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "binaryFile":
        return (reader.format("binaryFile").schema(BINARY_FILE)
                .option("recursiveFileLookup", "true").load(path)
                .select("path", F.col("modificationTime").alias("modified_at"), "length",
                        "content"))
    return reader.schema(LISTING).parquet(path)


def ingest_micro_batch(root: str, checkpoint: str):
    """The foreachBatch body: ingest one micro-batch of listing rows into the store at root.

    Run labels carry the stream's identity, its checkpoint, so that several
    streams can fill one store.
    """
    stream = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex
    def run(batch: DataFrame, epoch_id: int) -> None:
        ingest.ingest_polls(batch.sparkSession, batch, root, run_id=EPOCH_LABEL.format(stream, epoch_id))
    return run


def start_stream_ingest(stream: DataFrame, root: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None,
                        body=None) -> StreamingQuery:
    """Start ingesting a listing stream into the store at ``root``."""
    writer = (stream.writeStream.foreachBatch(body or ingest_micro_batch(root, checkpoint))
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Per ledger row: status, record_count and the fact and check rows stored for it."""
    store = TableStore(spark, ingest.IngestLayout(root).tables)
    facts = (store.read("trains").groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
             .unionByName(store.read("updates").groupBy("batch_id")
                          .agg(F.count(F.lit(1)).alias("n")))
             .groupBy("batch_id").agg(F.sum("n").alias("fact_rows")))
    checks = store.read("checks").groupBy("batch_id").agg(F.count(F.lit(1)).alias("check_rows"))
    zero = F.lit(0).cast("bigint")
    return (store.read("batches").join(facts, "batch_id", "left").join(checks, "batch_id", "left")
            .select(*POLL_KEY, "status", "record_count",
                    F.coalesce("fact_rows", zero).cast("bigint").alias("fact_rows"),
                    F.coalesce("check_rows", zero).cast("bigint").alias("check_rows")))
