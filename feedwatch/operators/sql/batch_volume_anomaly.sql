-- batch_volume_anomaly: reference SQL (DuckDB) over the stored tables.
WITH s AS (
  SELECT batch_id, source_name, endpoint_name, batch_time, record_count,
         sum(record_count) OVER w AS hs, count(record_count) OVER w AS hn
  FROM batches WHERE status = 'success'
  WINDOW w AS (PARTITION BY source_name, endpoint_name ORDER BY batch_time, batch_id
               ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT batch_id, source_name, endpoint_name, batch_time, record_count,
       CASE WHEN hn > 0 THEN hs::DOUBLE / hn END AS previous_avg_record_count,
       record_count - CASE WHEN hn > 0 THEN hs::DOUBLE / hn END AS record_count_difference,
       CASE WHEN hn = 0 THEN 'not_enough_history'
            WHEN 5 * record_count * hn < 4 * hs THEN 'low_volume_warning'
            WHEN 5 * record_count * hn > 6 * hs THEN 'high_volume_warning'
            ELSE 'normal' END AS volume_status
FROM s
