-- operational_monitoring_summary judged at 2024-04-01 00:20:00: reference SQL (DuckDB).
WITH c AS (
  SELECT batch_id,
         count(*) FILTER (WHERE status = 'warning') AS warning_checks,
         count(*) FILTER (WHERE status = 'fail') AS failed_checks
  FROM checks GROUP BY batch_id),
h AS (
  SELECT b.*, CASE WHEN coalesce(c.failed_checks, 0) > 0 THEN 'red'
                   WHEN coalesce(c.warning_checks, 0) > 0 THEN 'amber' ELSE 'green' END AS pipeline_health_status
  FROM batches b LEFT JOIN c ON b.batch_id = c.batch_id WHERE b.source_name = 'rail_api'),
l AS (
  SELECT source_name, endpoint_name, max(batch_time) AS latest_batch_time
  FROM batches WHERE status = 'success' AND source_name = 'rail_api' GROUP BY ALL),
f AS (
  SELECT source_name, endpoint_name,
         (epoch_us(TIMESTAMP '2024-04-01 00:20:00') - epoch_us(latest_batch_time)) / 60000000.0 AS minutes_since_last_success
  FROM l),
s AS (
  SELECT batch_id, record_count, sum(record_count) OVER w AS hs, count(record_count) OVER w AS hn
  FROM batches WHERE status = 'success' AND source_name = 'rail_api'
  WINDOW w AS (PARTITION BY source_name, endpoint_name ORDER BY batch_time, batch_id
               ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
v AS (
  SELECT batch_id,
         CASE WHEN hn = 0 THEN 'not_enough_history'
              WHEN 5 * record_count * hn < 4 * hs THEN 'low_volume_warning'
              WHEN 5 * record_count * hn > 6 * hs THEN 'high_volume_warning'
              ELSE 'normal' END AS volume_status,
         CASE WHEN hn > 0 THEN hs::DOUBLE / hn END AS previous_avg_record_count,
         record_count - CASE WHEN hn > 0 THEN hs::DOUBLE / hn END AS record_count_difference
  FROM s)
SELECT h.batch_id, h.source_name, h.endpoint_name, h.batch_time, h.record_count, h.status AS batch_status,
       h.pipeline_health_status, f.minutes_since_last_success,
       CASE WHEN f.minutes_since_last_success IS NULL THEN NULL
            WHEN f.minutes_since_last_success <= 10 THEN 'fresh'
            WHEN f.minutes_since_last_success <= 30 THEN 'warning' ELSE 'stale' END AS freshness_status,
       v.volume_status, v.previous_avg_record_count, v.record_count_difference
FROM h
LEFT JOIN f ON f.source_name = h.source_name AND f.endpoint_name = h.endpoint_name
LEFT JOIN v ON v.batch_id = h.batch_id
