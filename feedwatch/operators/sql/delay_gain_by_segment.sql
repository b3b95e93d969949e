WITH a AS (
  SELECT * FROM minute_updates
  WHERE trim(trip_id, ' ') <> '' AND trim(route_id, ' ') <> '' AND trim(stop_id, ' ') <> ''
    AND batch_time IS NOT NULL AND arrival_time_utc > 0
  QUALIFY row_number() OVER (PARTITION BY trip_id, start_date, stop_id
                             ORDER BY batch_time DESC, batch_id DESC NULLS LAST, trip_update_id DESC) = 1
), p AS (
  SELECT * FROM a WHERE arrival_time_utc <= (SELECT epoch(max(batch_time)) FROM minute_updates)
), s AS (
  SELECT * FROM p WHERE arrival_delay_seconds IS NOT NULL AND stop_sequence <> 0
  QUALIFY row_number() OVER (PARTITION BY route_id, trip_id, start_date, stop_sequence ORDER BY trip_update_id DESC) = 1
), g AS (
  SELECT route_id, stop_id AS to_stop_id, lag(stop_id) OVER w AS from_stop_id,
         arrival_delay_seconds::BIGINT - lag(arrival_delay_seconds) OVER w AS gain,
         arrival_time_utc - lag(arrival_time_utc) OVER w AS travel
  FROM s WINDOW w AS (PARTITION BY route_id, trip_id, start_date ORDER BY stop_sequence)
)
SELECT route_id, from_stop_id, to_stop_id, count(*) AS passages, avg(gain) AS mean_delay_gain_seconds,
       max(gain) AS max_delay_gain_seconds, avg(travel) AS mean_travel_seconds
FROM g WHERE from_stop_id IS NOT NULL GROUP BY ALL
