-- missing_coordinate_records: reference SQL (DuckDB) over the stored tables.
SELECT snapshot_id, batch_id, train_code, train_status, train_latitude, train_longitude, train_date,
       direction, public_message, batch_time
FROM trains WHERE train_latitude IS NULL OR train_longitude IS NULL
