-- daily_feed_availability: reference SQL (DuckDB) over the stored tables.
WITH d AS (
  SELECT source_name, endpoint_name, CAST(batch_time AS DATE) AS poll_date, count(*) AS polls,
         count(*) FILTER (WHERE status = 'success') AS successful_polls,
         count(*) FILTER (WHERE status = 'failed') AS failed_polls,
         count(*) FILTER (WHERE status = 'success' AND record_count = 0) AS empty_polls,
         sum(record_count) AS records
  FROM batches GROUP BY ALL)
SELECT source_name, endpoint_name, poll_date, polls::BIGINT AS polls, successful_polls::BIGINT AS successful_polls,
       failed_polls::BIGINT AS failed_polls, empty_polls::BIGINT AS empty_polls, records::BIGINT AS records,
       (CASE WHEN (polls) > 0 THEN sign(100*successful_polls) * (((200)*abs(100*successful_polls) + (polls)) // (2*(polls))) / 100.0 END)::DOUBLE AS success_rate_percent
FROM d
