-- trip_delay_by_route: reference SQL (DuckDB) over the stored tables.
SELECT route_id, count(*)::BIGINT AS stop_update_count,
       avg(arrival_delay_seconds)::DOUBLE AS avg_arrival_delay_seconds,
       avg(departure_delay_seconds)::DOUBLE AS avg_departure_delay_seconds,
       max(arrival_delay_seconds)::INT AS max_arrival_delay_seconds,
       max(departure_delay_seconds)::INT AS max_departure_delay_seconds,
       count(*) FILTER (WHERE arrival_delay_seconds > 300)::BIGINT AS arrivals_over_5_mins_late,
       count(*) FILTER (WHERE departure_delay_seconds > 300)::BIGINT AS departures_over_5_mins_late
FROM updates
WHERE route_id IS NOT NULL AND trim(route_id, ' ') <> ''
GROUP BY route_id
