-- dashboard_quality_issue_summary: reference SQL (DuckDB) over the stored tables.
SELECT source_name, check_name, status, count(*)::BIGINT AS check_runs,
       sum(issue_count)::BIGINT AS total_issue_count, avg(issue_count)::DOUBLE AS avg_issue_count,
       max(issue_count)::BIGINT AS max_issue_count, max(batch_time) AS latest_check_time
FROM checks WHERE status IN ('warning', 'fail')
GROUP BY source_name, check_name, status
