-- reconcile_ledger_counts: reference SQL (DuckDB) over the stored tables.
WITH f AS (
  SELECT batch_id, 'rail_api' AS source_name, count(*) AS n FROM trains GROUP BY batch_id
  UNION ALL
  SELECT batch_id, 'gtfsr_api', count(*) FROM updates GROUP BY batch_id),
c AS (SELECT batch_id, max(issue_count) AS checked_rows FROM checks WHERE check_name = 'total_rows' GROUP BY batch_id)
SELECT b.batch_id, b.source_name, b.record_count, coalesce(f.n, 0)::BIGINT AS stored_rows,
       c.checked_rows::BIGINT AS checked_rows,
       CASE WHEN b.record_count IS NOT NULL AND c.checked_rows IS NOT NULL
             AND b.record_count = coalesce(f.n, 0) AND b.record_count = c.checked_rows THEN 1 ELSE 0 END AS consistent
FROM batches b
LEFT JOIN f ON f.batch_id = b.batch_id AND f.source_name = b.source_name
LEFT JOIN c ON c.batch_id = b.batch_id
WHERE b.status = 'success' AND b.source_name IN ('rail_api', 'gtfsr_api')
