-- batch_record_trend: reference SQL (DuckDB) over the stored tables.
SELECT batch_id, source_name, endpoint_name, batch_time, record_count, status
FROM batches WHERE source_name = 'rail_api' ORDER BY batch_time
