"""Intermediate tables, size-checked joins and Arrow row streams shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..session import new_run_dir

# A join side of at most this many short rows and array elements (some 50 MB
# each) is sent to every executor; a larger one is joined by shuffling both sides.
BROADCAST_ROWS, BROADCAST_ELEMENTS = 500_000, 4_000_000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    It is computed once, later steps do not repeat its lineage, and a lost
    executor costs them nothing.
    """
    path = new_run_dir(df.sparkSession, f"llm-{label}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``stored``, but the written folder is deleted when the ``with`` block ends.

    What the block derives from the table has to be written inside the block.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, f"llm-{label}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def if_small(df: DataFrame, array: str | None = None) -> DataFrame:
    """Mark a stored table for broadcast if its counted size allows it.

    Its rows are short, but for one column of integers if ``array`` names it.
    """
    elements = F.sum(F.size(array)) if array else F.lit(0)
    rows, values = df.agg(F.count("*"), elements).first()
    return F.broadcast(df) if rows <= BROADCAST_ROWS and (values or 0) <= BROADCAST_ELEMENTS else df


def hash_share(key: str, share: float) -> Column:
    """Whether a row belongs to about this share of all rows, decided by its ``key`` alone."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30))


def sample(df: DataFrame, key: str, most: int) -> DataFrame:
    """All rows, or of a larger table nearly ``most``, chosen by a hash of ``key``.

    Tasks send on little more than the sample itself, and never more than ``most`` rows are returned.
    """
    rows = df.select(key).count()
    some = df if rows <= most else df.where(hash_share(key, 0.95 * most / rows))
    return some.orderBy(F.xxhash64(key), key).limit(most)


def arrow_schema(columns: str | StructType) -> pa.Schema:
    """The Arrow schema of columns, such as ``doc_id long, text string``."""
    return to_arrow_schema(StructType.fromDDL(columns) if isinstance(columns, str) else columns)


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a chunk holds about ``most`` bytes of text.

    A single longer text stays whole, in a chunk of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        start = size = 0
        for i, n in enumerate(lengths.to_pylist()):
            if size and size + n > most:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        yield batch.slice(start)


def map_texts(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict]],
              schema: str | StructType, column: str = "text") -> DataFrame:
    """Apply a vectorised function to chunks of rows with their whole texts.

    ``make`` runs once in each task and returns the function, which turns a
    chunk into the columns of ``schema``.
    """
    fields = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for chunk in text_chunks(batches, column):
            out = apply(chunk)
            yield pa.RecordBatch.from_arrays(
                [v.cast(f.type) if isinstance(v := out[f.name], pa.Array) else pa.array(v, f.type)
                 for f in fields], schema=fields)
        apply = chunk = out = None
        pa.default_memory_pool().release_unused()  # the worker process lives on

    return df.mapInArrow(run, schema)
