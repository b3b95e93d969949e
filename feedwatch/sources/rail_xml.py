"""Decoding rail XML polls: one row per record of every readable payload.

A poll is a root element holding one child per train, and each train one
child per field.  Payloads are parsed once, where they are read, by the
standard library's XML parser in Arrow batches: it accepts exactly the
well-formed documents, follows their declared encoding and keeps the order of
elements.  A document that it rejects becomes the error of its poll.
"""

from __future__ import annotations

import sys
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The parser runs on executors without feedwatch installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _local_name(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def document_records(data: bytes) -> tuple[list | None, str | None]:
    """(records, error) of one document; one of them is None.

    A record is a child of the root, as (local tag name, text) pairs of its own
    children.  An empty element has the text None.  A repeated tag keeps its last
    value and place, so pairs are in the order of last occurrence.
    """
    try:
        root = ET.fromstring(data)
    except (ET.ParseError, LookupError, ValueError) as exc:  # also unknown encodings
        return None, f"malformed XML: {exc}"
    records = []
    for child in root:
        fields: dict[str, str | None] = {}
        for field in child:
            name = _local_name(field.tag)
            fields.pop(name, None)
            fields[name] = "".join(field.itertext()) or None
        records.append(list(fields.items()))
    return records, None


def parse_rail_payloads(payloads: DataFrame) -> DataFrame:
    """Per poll file: the records array (NULL when unreadable) and the error, if any.

    Columns: the payload columns without the bytes, ``records`` (array of
    field maps, empty maps for records without fields, NULL values for empty
    elements) and ``error`` (fetch error, or a decode error for malformed XML).
    """
    keep = [f for f in payloads.schema.fields if f.name != "payload"]
    record_type = pa.list_(pa.map_(pa.string(), pa.string()))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failures = batch.column("fetch_error").to_pylist()
            for i, data in enumerate(batch.column("payload")):  # a batch for each poll, so that one is held at a time
                found, error = None, failures[i]
                if error is None:
                    found, error = (document_records(data.as_py()) if data.is_valid
                                    else (None, "no payload"))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(f.name).slice(i, 1) for f in keep), pa.array([found], record_type),
                     pa.array([error], pa.string())], names=[*[f.name for f in keep], "records", "error"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keep)
    return payloads.mapInArrow(parse, f"{kept}, records array<map<string,string>>, error string")


def rail_records(parsed: DataFrame) -> DataFrame:
    """One row per record of readable polls: raw_file_path, batch_time, position (from 1), fields."""
    keep = [c for c in parsed.columns if c not in ("records", "error")]
    return (parsed.filter(F.col("error").isNull())
            .select(*keep, F.posexplode("records").alias("_pos", "fields"))
            .select(*keep, (F.col("_pos") + 1).cast("int").alias("position"), "fields"))


def decode_rail_xml(payloads: DataFrame) -> DataFrame:
    """Records of every readable rail payload, copies decoded separately."""
    return rail_records(parse_rail_payloads(payloads)).select(
        "raw_file_path", "batch_time", "position", "fields")
