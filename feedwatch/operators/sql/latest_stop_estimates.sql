-- latest_stop_estimates: reference SQL (DuckDB) over the stored tables.
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id, start_date, stop_id
                               ORDER BY batch_time DESC NULLS LAST, batch_id DESC NULLS LAST,
                                        trip_update_id DESC) AS rn,
         count(*) OVER (PARTITION BY trip_id, start_date, stop_id) AS polls_seen
  FROM updates
  WHERE trip_id IS NOT NULL AND trim(trip_id, ' ') <> '' AND stop_id IS NOT NULL AND trim(stop_id, ' ') <> '')
SELECT trip_id, start_date, stop_id, route_id, stop_sequence, arrival_delay_seconds, arrival_time_utc,
       departure_delay_seconds, departure_time_utc, batch_id, batch_time, trip_update_id,
       polls_seen::BIGINT AS polls_seen
FROM k WHERE rn = 1
