-- trip_update_detail: reference SQL (DuckDB) over the stored tables.
SELECT trip_update_id, batch_id, entity_id, trip_id, route_id, start_time, start_date,
       schedule_relationship, vehicle_id, stop_sequence, stop_id, arrival_delay_seconds,
       departure_delay_seconds, arrival_time_utc, departure_time_utc, batch_time, created_at,
       CASE WHEN (trip_id IS NULL OR trim(trip_id, ' ') = '') THEN 1 ELSE 0 END AS missing_trip_id_flag,
       CASE WHEN (route_id IS NULL OR trim(route_id, ' ') = '') THEN 1 ELSE 0 END AS missing_route_id_flag,
       CASE WHEN (stop_id IS NULL OR trim(stop_id, ' ') = '') THEN 1 ELSE 0 END AS missing_stop_id_flag
FROM updates
