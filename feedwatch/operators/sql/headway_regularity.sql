WITH a AS (
  SELECT * FROM minute_updates
  WHERE trim(trip_id, ' ') <> '' AND trim(route_id, ' ') <> '' AND trim(stop_id, ' ') <> ''
    AND batch_time IS NOT NULL AND arrival_time_utc > 0
  QUALIFY row_number() OVER (PARTITION BY trip_id, start_date, stop_id
                             ORDER BY batch_time DESC, batch_id DESC NULLS LAST, trip_update_id DESC) = 1
), p AS (
  SELECT * FROM a WHERE arrival_time_utc <= (SELECT epoch(max(batch_time)) FROM minute_updates)
), h AS (
  SELECT route_id, start_date, stop_id, arrival_time_utc - lag(arrival_time_utc) OVER (
           PARTITION BY route_id, start_date, stop_id ORDER BY arrival_time_utc) AS headway
  FROM p
)
SELECT route_id, start_date, stop_id, count(*) AS arrivals, avg(headway) AS mean_headway_seconds,
       max(headway) AS max_headway_seconds, sum(headway * headway) / nullif(2 * sum(headway), 0) AS mean_wait_seconds
FROM h GROUP BY ALL HAVING count(*) > 1
