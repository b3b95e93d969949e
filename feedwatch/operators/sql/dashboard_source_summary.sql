-- dashboard_source_summary: reference SQL (DuckDB) over the stored tables.
SELECT source_name, endpoint_name, count(*)::BIGINT AS total_batches,
       sum(record_count)::BIGINT AS total_records_processed, avg(record_count)::DOUBLE AS avg_records_per_batch,
       min(record_count)::BIGINT AS min_records_per_batch, max(record_count)::BIGINT AS max_records_per_batch,
       count(*) FILTER (WHERE status = 'success')::BIGINT AS successful_batches,
       count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed_batches,
       max(batch_time) AS latest_batch_time
FROM batches GROUP BY source_name, endpoint_name
