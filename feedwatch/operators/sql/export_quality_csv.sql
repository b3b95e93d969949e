-- export_quality_csv: the check rows that must read back unchanged, as reference SQL (DuckDB).
SELECT check_id, batch_id, source_name, check_name, issue_count, status, details, batch_time
FROM checks
