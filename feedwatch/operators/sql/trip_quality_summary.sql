-- trip_quality_summary: reference SQL (DuckDB) over the stored tables.
SELECT check_id, batch_id, check_name, issue_count, status, details, batch_time, created_at
FROM checks WHERE source_name = 'gtfsr_api'
