-- trip_quality_suite: reference SQL (DuckDB) over the stored tables.
WITH g AS (SELECT batch_id, trip_id, stop_id, arrival_time_utc, departure_time_utc, count(*) AS n,
                  count(*) FILTER (WHERE (route_id IS NULL OR regexp_full_match(coalesce(route_id, ''), '[\s\x0b\x1c-\x1f\x85\p{Z}]*'))) AS nroute
           FROM updates GROUP BY ALL),
p AS (SELECT batch_id, sum(n) AS n,
         sum(n) FILTER (WHERE (trip_id IS NULL OR regexp_full_match(coalesce(trip_id, ''), '[\s\x0b\x1c-\x1f\x85\p{Z}]*'))) AS missing_trip_id,
         sum(nroute) AS missing_route_id,
         sum(n) FILTER (WHERE (stop_id IS NULL OR regexp_full_match(coalesce(stop_id, ''), '[\s\x0b\x1c-\x1f\x85\p{Z}]*'))) AS missing_stop_id,
         sum(n) FILTER (WHERE n > 1) AS duplicate_trip_stop_time
      FROM g GROUP BY batch_id),
j AS (SELECT b.batch_id, b.source_name, b.batch_time, p.* EXCLUDE (batch_id)
      FROM batches b LEFT JOIN p ON p.batch_id = b.batch_id
      WHERE b.status = 'success' AND b.source_name = 'gtfsr_api'),
r AS (
SELECT batch_id, source_name, 'total_rows' AS check_name, coalesce(n, 0)::BIGINT AS issue_count, 'info' AS status, 'rows stored for the poll' AS details, batch_time FROM j
UNION ALL
SELECT batch_id, source_name, 'empty_feed_response', 1, 'fail', 'the poll returned no rows' AS details, batch_time FROM j WHERE coalesce(n, 0) = 0
UNION ALL
SELECT batch_id, source_name, 'missing_trip_id', coalesce(missing_trip_id, 0)::BIGINT, CASE WHEN missing_trip_id > 0 THEN 'warning' ELSE 'pass' END, 'stop-time updates with a missing or blank trip_id' AS details, batch_time FROM j WHERE coalesce(n, 0) > 0
UNION ALL
SELECT batch_id, source_name, 'missing_route_id', coalesce(missing_route_id, 0)::BIGINT, CASE WHEN missing_route_id > 0 THEN 'warning' ELSE 'pass' END, 'stop-time updates with a missing or blank route_id' AS details, batch_time FROM j WHERE coalesce(n, 0) > 0
UNION ALL
SELECT batch_id, source_name, 'missing_stop_id', coalesce(missing_stop_id, 0)::BIGINT, CASE WHEN missing_stop_id > 0 THEN 'warning' ELSE 'pass' END, 'stop-time updates with a missing or blank stop_id' AS details, batch_time FROM j WHERE coalesce(n, 0) > 0
UNION ALL
SELECT batch_id, source_name, 'duplicate_trip_stop_time', coalesce(duplicate_trip_stop_time, 0)::BIGINT, CASE WHEN duplicate_trip_stop_time > 0 THEN 'warning' ELSE 'pass' END, 'stop-time updates repeating trip, stop, arrival and departure time' AS details, batch_time FROM j WHERE coalesce(n, 0) > 0)
SELECT batch_id, source_name, check_name, issue_count, status, details, batch_time FROM r
