-- combined_batch_monitor: reference SQL (DuckDB) over the stored tables.
SELECT batch_id, source_name, endpoint_name, batch_time, record_count, status, error_message, created_at
FROM batches
