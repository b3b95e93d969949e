-- train_quality_suite: reference SQL (DuckDB) over the stored tables.
WITH g AS (SELECT batch_id, train_code, count(*) AS n,
                  count(*) FILTER (WHERE train_latitude IS NULL) AS nlat,
                  count(*) FILTER (WHERE train_longitude IS NULL) AS nlon,
                  count(*) FILTER (WHERE lower(train_status) IS NULL OR lower(train_status) NOT IN ('n', 'r', 't')) AS nst
           FROM trains GROUP BY batch_id, train_code),
p AS (SELECT batch_id, sum(n) AS n,
         sum(n) FILTER (WHERE (train_code IS NULL OR regexp_full_match(coalesce(train_code, ''), '[\s\x0b\x1c-\x1f\x85\p{Z}]*'))) AS missing_train_code,
         sum(n) FILTER (WHERE n > 1) AS duplicate_train_code,
         sum(nlat) AS missing_train_latitude,
         sum(nlon) AS missing_train_longitude,
         sum(nst) AS unexpected_train_status
      FROM g GROUP BY batch_id),
j AS (SELECT b.batch_id, b.source_name, b.batch_time, p.* EXCLUDE (batch_id)
      FROM batches b LEFT JOIN p ON p.batch_id = b.batch_id
      WHERE b.status = 'success' AND b.source_name = 'rail_api'),
r AS (
SELECT batch_id, source_name, 'total_rows' AS check_name, coalesce(n, 0)::BIGINT AS issue_count, 'info' AS status, 'rows stored for the poll' AS details, batch_time FROM j
UNION ALL
SELECT batch_id, source_name, 'empty_api_response', 1, 'fail', 'the poll returned no rows' AS details, batch_time FROM j WHERE coalesce(n, 0) = 0
UNION ALL
SELECT batch_id, source_name, 'missing_train_code', coalesce(missing_train_code, 0)::BIGINT, CASE WHEN missing_train_code > 0 THEN 'fail' ELSE 'pass' END, 'train snapshots with a missing or blank train_code' AS details, batch_time FROM j WHERE coalesce(n, 0) > 0
UNION ALL
SELECT batch_id, source_name, 'duplicate_train_code', coalesce(duplicate_train_code, 0)::BIGINT, CASE WHEN duplicate_train_code > 0 THEN 'warning' ELSE 'pass' END, 'train snapshots whose train_code occurs more than once in the poll' AS details, batch_time FROM j WHERE coalesce(n, 0) > 0
UNION ALL
SELECT batch_id, source_name, 'missing_train_latitude', coalesce(missing_train_latitude, 0)::BIGINT, CASE WHEN missing_train_latitude > 0 THEN 'warning' ELSE 'pass' END, 'train snapshots without a numeric latitude' AS details, batch_time FROM j WHERE coalesce(n, 0) > 0
UNION ALL
SELECT batch_id, source_name, 'missing_train_longitude', coalesce(missing_train_longitude, 0)::BIGINT, CASE WHEN missing_train_longitude > 0 THEN 'warning' ELSE 'pass' END, 'train snapshots without a numeric longitude' AS details, batch_time FROM j WHERE coalesce(n, 0) > 0
UNION ALL
SELECT batch_id, source_name, 'unexpected_train_status', coalesce(unexpected_train_status, 0)::BIGINT, CASE WHEN unexpected_train_status > 0 THEN 'warning' ELSE 'pass' END, 'train snapshots whose status is not N, R or T' AS details, batch_time FROM j WHERE coalesce(n, 0) > 0)
SELECT batch_id, source_name, check_name, issue_count, status, details, batch_time FROM r
