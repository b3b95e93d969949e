-- latest_ingestion_freshness judged at 2024-04-01 00:20:00: reference SQL (DuckDB) over the ledger.
WITH l AS (
  SELECT source_name, endpoint_name, max(batch_time) AS latest_batch_time
  FROM batches WHERE status = 'success' GROUP BY source_name, endpoint_name)
SELECT source_name, endpoint_name, latest_batch_time,
       (epoch_us(TIMESTAMP '2024-04-01 00:20:00') - epoch_us(latest_batch_time)) / 60000000.0
         AS minutes_since_last_success,
       CASE WHEN (epoch_us(TIMESTAMP '2024-04-01 00:20:00') - epoch_us(latest_batch_time)) <= 10 * 60000000 THEN 'fresh'
            WHEN (epoch_us(TIMESTAMP '2024-04-01 00:20:00') - epoch_us(latest_batch_time)) <= 30 * 60000000 THEN 'warning'
            ELSE 'stale' END AS freshness_status
FROM l
