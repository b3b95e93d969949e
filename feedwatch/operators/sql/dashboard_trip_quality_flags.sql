-- dashboard_trip_quality_flags: reference SQL (DuckDB) over the stored tables.
WITH f AS (
  SELECT batch_id, count(*) AS n,
         count(*) FILTER (WHERE (trip_id IS NULL OR trim(trip_id, ' ') = '')) AS mt,
         count(*) FILTER (WHERE (route_id IS NULL OR trim(route_id, ' ') = '')) AS mr,
         count(*) FILTER (WHERE (stop_id IS NULL OR trim(stop_id, ' ') = '')) AS ms
  FROM updates GROUP BY batch_id)
SELECT batch_id, n::BIGINT AS total_trip_update_rows, mt::BIGINT AS missing_trip_id_rows,
       mr::BIGINT AS missing_route_id_rows, ms::BIGINT AS missing_stop_id_rows,
       (CASE WHEN (n) > 0 THEN sign(100*mt) * (((200)*abs(100*mt) + (n)) // (2*(n))) / 100.0 END)::DOUBLE AS missing_trip_id_percent
FROM f
