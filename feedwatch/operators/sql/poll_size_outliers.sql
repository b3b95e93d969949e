WITH f AS (
  SELECT regexp_extract(path, '([^/]*)$', 1) AS name, octet_length(content) AS bytes FROM landed_files
), p AS (
  SELECT CASE WHEN name LIKE 'rail%' THEN 'rail_api' ELSE 'gtfsr_api' END AS source_name,
         CASE WHEN name LIKE 'rail%' THEN 'current_trains_xml' ELSE 'trip_updates_v2' END AS endpoint_name,
         strptime(regexp_extract(name, '[0-9]{8}_[0-9]{6}'), '%Y%m%d_%H%M%S') AS batch_time, max(bytes) AS payload_bytes
  FROM f WHERE regexp_full_match(name, 'rail_current_trains_[0-9]{8}_[0-9]{6}\.xml|trip_updates_[0-9]{8}_[0-9]{6}\.pb')
  GROUP BY ALL
), m AS (
  SELECT *, median(payload_bytes) OVER (PARTITION BY source_name, endpoint_name ORDER BY batch_time
                                        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS previous_median_bytes FROM p
)
SELECT *, CASE WHEN previous_median_bytes IS NULL THEN 'not_enough_history'
               WHEN 10 * payload_bytes < 8 * previous_median_bytes THEN 'low_volume_warning'
               WHEN 10 * payload_bytes > 12 * previous_median_bytes THEN 'high_volume_warning'
               ELSE 'normal' END AS size_status
FROM m
