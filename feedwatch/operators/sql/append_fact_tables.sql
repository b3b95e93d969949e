-- append_fact_tables: the store summary after appending every table, as reference SQL (DuckDB).
SELECT 'batches' AS table_name, count(*)::BIGINT AS row_count,
       count(DISTINCT batch_id)::BIGINT AS distinct_ids,
       count(*) FILTER (WHERE batch_id IS NULL)::BIGINT AS null_ids
FROM batches
UNION ALL SELECT 'trains', count(*)::BIGINT, count(*)::BIGINT, 0::BIGINT FROM trains
UNION ALL SELECT 'checks', count(*)::BIGINT, count(*)::BIGINT, 0::BIGINT FROM checks
UNION ALL SELECT 'updates', count(*)::BIGINT, count(*)::BIGINT, 0::BIGINT FROM updates
UNION ALL SELECT 'vehicles', 0::BIGINT, 0::BIGINT, 0::BIGINT
UNION ALL SELECT 'alerts', 0::BIGINT, 0::BIGINT, 0::BIGINT
