WITH r AS (
  SELECT *, epoch(batch_time)::BIGINT AS made FROM minute_updates
  WHERE trim(trip_id, ' ') <> '' AND trim(route_id, ' ') <> '' AND trim(stop_id, ' ') <> ''
    AND batch_time IS NOT NULL AND arrival_time_utc > 0
), f AS (
  SELECT *, first_value(arrival_time_utc) OVER w AS final_time, first_value(batch_time) OVER w AS final_poll FROM r
  WINDOW w AS (PARTITION BY trip_id, start_date, stop_id
               ORDER BY batch_time DESC, batch_id DESC NULLS LAST, trip_update_id DESC)
), e AS (
  SELECT route_id, final_time - made AS lead, batch_time < final_poll AS earlier, abs(arrival_time_utc - final_time) AS off
  FROM f WHERE final_time >= made
)
SELECT route_id, lead // 300 * 5 AS lead_minutes, count(*) AS estimates, count(*) FILTER (earlier) AS revised,
       avg(off) FILTER (earlier) AS mean_absolute_error_seconds,
       count(*) FILTER (earlier AND off > 300) AS over_5_mins_off
FROM e GROUP BY ALL
