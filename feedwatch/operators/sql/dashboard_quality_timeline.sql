-- dashboard_quality_timeline: reference SQL (DuckDB) over the stored tables.
SELECT c.batch_id, c.source_name, b.endpoint_name, c.check_name, c.status, c.issue_count, c.batch_time
FROM checks c LEFT JOIN batches b ON c.batch_id = b.batch_id
