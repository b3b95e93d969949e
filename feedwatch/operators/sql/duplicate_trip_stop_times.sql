-- duplicate_trip_stop_times: reference SQL (DuckDB) over the stored tables.
SELECT batch_id, trip_id, stop_id, arrival_time_utc, departure_time_utc, count(*)::BIGINT AS duplicate_count
FROM updates
GROUP BY batch_id, trip_id, stop_id, arrival_time_utc, departure_time_utc HAVING count(*) > 1
