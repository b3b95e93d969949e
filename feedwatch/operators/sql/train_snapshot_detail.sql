-- train_snapshot_detail: reference SQL (DuckDB) over the stored tables.
SELECT snapshot_id, batch_id, train_code, train_status, train_latitude, train_longitude, train_date,
       direction, public_message, batch_time, created_at,
       CASE WHEN train_latitude IS NULL OR train_longitude IS NULL THEN 1 ELSE 0 END AS missing_coordinate_flag
FROM trains
