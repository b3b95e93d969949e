-- archive_raw_payloads: what the archive must hold, as reference SQL (DuckDB).
WITH f AS (
  SELECT *, regexp_extract(path, '([^/]*)$', 1) AS name FROM landed_files),
p AS (
  SELECT *, regexp_extract(name, '^([a-z_]+)_([0-9]{8}_[0-9]{6})\.([a-z]+)$', 1) AS stem,
            regexp_extract(name, '^([a-z_]+)_([0-9]{8}_[0-9]{6})\.([a-z]+)$', 2) AS stamp,
            regexp_extract(name, '^([a-z_]+)_([0-9]{8}_[0-9]{6})\.([a-z]+)$', 3) AS suffix
  FROM f)
SELECT CASE WHEN stem = 'rail_current_trains' THEN 'rail_api' ELSE 'gtfsr_api' END AS source_name,
       CAST(try_strptime(stamp, '%Y%m%d_%H%M%S') AS DATE) AS poll_date,
       try_strptime(stamp, '%Y%m%d_%H%M%S') AS batch_time,
       path AS raw_file_path,
       octet_length(content)::BIGINT AS payload_length,
       sha256(content) AS payload_sha256
FROM p
WHERE ((stem = 'rail_current_trains' AND suffix IN ('xml', 'err'))
    OR (stem = 'trip_updates' AND suffix IN ('pb', 'err')))
  AND try_strptime(stamp, '%Y%m%d_%H%M%S') IS NOT NULL
