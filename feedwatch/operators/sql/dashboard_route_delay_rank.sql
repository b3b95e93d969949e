-- dashboard_route_delay_rank: reference SQL (DuckDB) over the stored tables.
WITH s AS (
  SELECT route_id, count(*) AS n, sum(arrival_delay_seconds) AS sa, count(arrival_delay_seconds) AS na,
         sum(departure_delay_seconds) AS sd, count(departure_delay_seconds) AS nd,
         max(arrival_delay_seconds) AS ma, max(departure_delay_seconds) AS md,
         count(*) FILTER (WHERE arrival_delay_seconds > 300) AS la,
         count(*) FILTER (WHERE departure_delay_seconds > 300) AS ld
  FROM updates WHERE route_id IS NOT NULL AND trim(route_id, ' ') <> ''
  GROUP BY route_id)
SELECT route_id, n::BIGINT AS stop_update_count,
       (CASE WHEN (na) > 0 THEN sign(sa) * (((200)*abs(sa) + (na)) // (2*(na))) / 100.0 END)::DOUBLE AS avg_arrival_delay_seconds,
       (CASE WHEN (60*na) > 0 THEN sign(sa) * (((200)*abs(sa) + (60*na)) // (2*(60*na))) / 100.0 END)::DOUBLE AS avg_arrival_delay_minutes,
       (CASE WHEN (nd) > 0 THEN sign(sd) * (((200)*abs(sd) + (nd)) // (2*(nd))) / 100.0 END)::DOUBLE AS avg_departure_delay_seconds,
       (CASE WHEN (60*nd) > 0 THEN sign(sd) * (((200)*abs(sd) + (60*nd)) // (2*(60*nd))) / 100.0 END)::DOUBLE AS avg_departure_delay_minutes,
       ma::INT AS max_arrival_delay_seconds, md::INT AS max_departure_delay_seconds,
       la::BIGINT AS arrivals_over_5_mins_late, ld::BIGINT AS departures_over_5_mins_late
FROM s WHERE n >= 10
