-- dashboard_rail_batch_trend: reference SQL (DuckDB) over the stored tables.
SELECT batch_id, batch_time, record_count, status, endpoint_name
FROM batches WHERE source_name = 'rail_api'
