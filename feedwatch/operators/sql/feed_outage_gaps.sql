-- feed_outage_gaps: reference SQL (DuckDB) over the stored tables.
WITH t AS (SELECT DISTINCT source_name, endpoint_name, batch_time FROM batches WHERE status = 'success'),
g AS (SELECT source_name, endpoint_name,
             lag(batch_time) OVER (PARTITION BY source_name, endpoint_name ORDER BY batch_time) AS gap_start,
             batch_time AS gap_end FROM t)
SELECT source_name, endpoint_name, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes
FROM g WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) > 30 * 60000000
