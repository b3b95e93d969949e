"""Feed identities and the schemas of the stored tables and of the poll inputs."""

from __future__ import annotations

from pyspark.sql import types as T

# The feeds: (source_name, endpoint_name) and the file-name stem of a poll.
RAIL_SOURCE, RAIL_ENDPOINT, RAIL_STEM = "rail_api", "current_trains_xml", "rail_current_trains"
TRIP_SOURCE, TRIP_ENDPOINT, TRIP_STEM = "gtfsr_api", "trip_updates_v2", "trip_updates"
ALERT_ENDPOINT, ALERT_STEM = "service_alerts_v2", "service_alerts"  # of the same source as trip updates

POLL_KEY = ["source_name", "endpoint_name", "batch_time"]


_TYPES = {"STRING": T.StringType(), "BIGINT": T.LongType(), "INT": T.IntegerType(),
          "DOUBLE": T.DoubleType(), "BINARY": T.BinaryType(), "BOOLEAN": T.BooleanType(),
          "DATE": T.DateType(), "TIMESTAMP": T.TimestampType(),
          "TIMESTAMP_NTZ": T.TimestampNTZType()}


def _type(name: str) -> T.DataType:
    if name.startswith("DECIMAL("):
        precision, scale = name[len("DECIMAL("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _TYPES[name]


def _schema(columns: str) -> T.StructType:
    """A flat schema from ``"name TYPE, name TYPE, ..."`` (no session needed)."""
    fields = []
    for item in columns.replace("), ", ")|").replace(", ", "|").split("|"):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(type_name.strip().replace(" ", ""))))
    return T.StructType(fields)


# A binary file listing, as Spark's binaryFile source gives it (column names
# normalised): one row per landed file.
LISTING = _schema("path STRING, modified_at TIMESTAMP, length BIGINT, content BINARY")

# The columns of Spark's binaryFile source.
BINARY_FILE = _schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY")

# One row per poll file: the input relation of every decoder.
PAYLOADS = _schema(
    "source_name STRING, endpoint_name STRING, batch_time TIMESTAMP_NTZ, "
    "raw_file_path STRING, payload BINARY, fetch_error STRING")

BATCHES = _schema(
    "batch_id BIGINT, source_name STRING, endpoint_name STRING, batch_time TIMESTAMP_NTZ, "
    "raw_file_path STRING, processed_file_path STRING, record_count BIGINT, status STRING, "
    "error_message STRING, created_at TIMESTAMP_NTZ")

TRAINS = _schema(
    "snapshot_id BIGINT, batch_id BIGINT, train_status STRING, train_latitude DECIMAL(10,6), "
    "train_longitude DECIMAL(10,6), train_code STRING, train_date STRING, public_message STRING, "
    "direction STRING, batch_time TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ")

CHECKS = _schema(
    "check_id BIGINT, batch_id BIGINT, source_name STRING, check_name STRING, issue_count BIGINT, "
    "status STRING, details STRING, batch_time TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ")

UPDATES = _schema(
    "trip_update_id BIGINT, batch_id BIGINT, entity_id STRING, trip_id STRING, route_id STRING, "
    "start_time STRING, start_date STRING, schedule_relationship STRING, vehicle_id STRING, "
    "stop_sequence INT, stop_id STRING, arrival_delay_seconds INT, arrival_time_utc BIGINT, "
    "departure_delay_seconds INT, departure_time_utc BIGINT, batch_time TIMESTAMP_NTZ, "
    "created_at TIMESTAMP_NTZ")

VEHICLES = _schema(
    "vehicle_position_id BIGINT, batch_id BIGINT, entity_id STRING, trip_id STRING, "
    "route_id STRING, start_time STRING, start_date STRING, schedule_relationship STRING, "
    "vehicle_id STRING, vehicle_label STRING, latitude DECIMAL(10,6), longitude DECIMAL(10,6), "
    "bearing DECIMAL(10,2), speed DECIMAL(10,2), timestamp_utc BIGINT, "
    "current_stop_sequence INT, stop_id STRING, current_status STRING, congestion_level STRING, "
    "occupancy_status STRING, batch_time TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ")

ALERTS = _schema(
    "service_alert_id BIGINT, batch_id BIGINT, entity_id STRING, cause STRING, effect STRING, "
    "active_start_utc BIGINT, active_end_utc BIGINT, route_id STRING, stop_id STRING, "
    "trip_id STRING, header_text STRING, description_text STRING, url STRING, "
    "batch_time TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ")

# The six stored tables, in declaration order, with their schemas.
TABLES: dict[str, T.StructType] = {
    "batches": BATCHES,
    "trains": TRAINS,
    "checks": CHECKS,
    "updates": UPDATES,
    "vehicles": VEHICLES,
    "alerts": ALERTS,
}

# The seven train columns, in stored order.
TRAIN_FIELDS = ["train_status", "train_latitude", "train_longitude", "train_code",
                "train_date", "public_message", "direction"]

# Columns of a flattened stop-time update, in stored order (between batch_id
# and batch_time).
UPDATE_FIELDS = ["entity_id", "trip_id", "route_id", "start_time", "start_date",
                 "schedule_relationship", "vehicle_id", "stop_sequence", "stop_id",
                 "arrival_delay_seconds", "arrival_time_utc", "departure_delay_seconds",
                 "departure_time_utc"]
