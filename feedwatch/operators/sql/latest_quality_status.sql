-- latest_quality_status: reference SQL (DuckDB) over the stored tables.
SELECT c.batch_id, c.source_name, c.check_name, c.issue_count, c.status, c.details, c.batch_time
FROM checks c
JOIN (SELECT max(batch_id) AS batch_id FROM batches WHERE source_name = 'rail_api') l ON c.batch_id = l.batch_id
