-- quality_check_summary: reference SQL (DuckDB) over the stored tables.
SELECT check_id, batch_id, source_name, check_name, issue_count, status, details, batch_time, created_at
FROM checks
