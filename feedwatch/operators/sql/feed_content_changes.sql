WITH e AS (
  SELECT batch_time, {'t': trip_id, 'd': start_date, 's': stop_id} AS id,
         {'a': arrival_time_utc, 'b': arrival_delay_seconds, 'c': departure_time_utc, 'd': departure_delay_seconds} AS told
  FROM minute_updates WHERE batch_time IS NOT NULL AND trim(trip_id, ' ') <> '' AND trim(stop_id, ' ') <> ''
  QUALIFY row_number() OVER (PARTITION BY batch_time, trip_id, start_date, stop_id ORDER BY trip_update_id DESC) = 1
), p AS (
  SELECT batch_time, lag(batch_time) OVER (ORDER BY batch_time) AS earlier FROM (SELECT DISTINCT batch_time FROM e)
), b AS (
  SELECT p.batch_time, e.id, e.told FROM p JOIN e ON e.batch_time = p.earlier
), c AS (
  SELECT coalesce(e.batch_time, b.batch_time) AS batch_time, count(e.id) AS estimates,
         count(*) FILTER (b.id IS NULL) AS added, count(*) FILTER (e.id IS NULL) AS removed,
         count(*) FILTER (e.id IS NOT NULL AND b.id IS NOT NULL AND e.told IS DISTINCT FROM b.told) AS changed,
         count(*) FILTER (e.id IS NOT NULL AND b.id IS NOT NULL AND e.told IS NOT DISTINCT FROM b.told) AS unchanged
  FROM e FULL JOIN b ON e.batch_time = b.batch_time AND e.id IS NOT DISTINCT FROM b.id GROUP BY 1
)
SELECT c.batch_time, estimates, CASE WHEN earlier IS NOT NULL THEN added END AS added,
       CASE WHEN earlier IS NOT NULL THEN removed END AS removed, CASE WHEN earlier IS NOT NULL THEN changed END AS changed,
       CASE WHEN earlier IS NOT NULL THEN unchanged END AS unchanged,
       CASE WHEN earlier IS NOT NULL THEN (added + removed + changed = 0)::INT END AS frozen
FROM c JOIN p USING (batch_time)
