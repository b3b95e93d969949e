-- route_delay_latest_estimates: reference SQL (DuckDB) over the stored tables.
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id, start_date, stop_id
                               ORDER BY batch_time DESC NULLS LAST, batch_id DESC NULLS LAST,
                                        trip_update_id DESC) AS rn
  FROM updates
  WHERE trip_id IS NOT NULL AND trim(trip_id, ' ') <> '' AND stop_id IS NOT NULL AND trim(stop_id, ' ') <> '')
SELECT route_id, count(*)::BIGINT AS stop_count,
       avg(arrival_delay_seconds)::DOUBLE AS avg_arrival_delay_seconds,
       avg(departure_delay_seconds)::DOUBLE AS avg_departure_delay_seconds,
       max(arrival_delay_seconds)::INT AS max_arrival_delay_seconds,
       max(departure_delay_seconds)::INT AS max_departure_delay_seconds,
       count(*) FILTER (WHERE arrival_delay_seconds > 300)::BIGINT AS arrivals_over_5_mins_late,
       count(*) FILTER (WHERE departure_delay_seconds > 300)::BIGINT AS departures_over_5_mins_late
FROM k WHERE rn = 1 AND route_id IS NOT NULL AND trim(route_id, ' ') <> ''
GROUP BY route_id
