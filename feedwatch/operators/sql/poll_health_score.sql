-- poll_health_score: reference SQL (DuckDB) over the stored tables.
WITH c AS (
  SELECT batch_id, count(*) AS total_checks,
         count(*) FILTER (WHERE status = 'pass') AS passed_checks,
         count(*) FILTER (WHERE status = 'warning') AS warning_checks,
         count(*) FILTER (WHERE status = 'fail') AS failed_checks
  FROM checks GROUP BY batch_id)
SELECT b.batch_id, b.source_name, b.endpoint_name, b.batch_time, b.record_count, b.status AS batch_status,
       coalesce(c.total_checks, 0)::BIGINT AS total_checks, coalesce(c.passed_checks, 0)::BIGINT AS passed_checks,
       coalesce(c.warning_checks, 0)::BIGINT AS warning_checks, coalesce(c.failed_checks, 0)::BIGINT AS failed_checks,
       CASE WHEN coalesce(c.failed_checks, 0) > 0 THEN 'red'
            WHEN coalesce(c.warning_checks, 0) > 0 THEN 'amber' ELSE 'green' END AS pipeline_health_status
FROM batches b LEFT JOIN c ON b.batch_id = c.batch_id
WHERE b.source_name = 'rail_api'
