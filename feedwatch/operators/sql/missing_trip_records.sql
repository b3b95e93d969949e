-- missing_trip_records: reference SQL (DuckDB) over the stored tables.
SELECT trip_update_id, batch_id, entity_id, trip_id, route_id, start_time, start_date, vehicle_id,
       stop_sequence, stop_id, arrival_delay_seconds, departure_delay_seconds, batch_time
FROM updates WHERE (trip_id IS NULL OR trim(trip_id, ' ') = '')
