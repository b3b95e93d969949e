WITH r AS (
  SELECT *, TRY_CAST(regexp_extract(public_message, '\((-?[0-9]{1,4}) mins late\)', 1) AS INT) AS late
  FROM trains WHERE trim(train_code, ' ') <> '' AND trim(train_date, ' ') <> ''
), n AS (
  SELECT *, row_number() OVER (PARTITION BY train_code, train_date
                               ORDER BY batch_time NULLS FIRST, snapshot_id) AS place FROM r
)
SELECT train_code, train_date, count(*) AS snapshots, min(batch_time) AS first_seen, max(batch_time) AS last_seen,
       arg_max_null(train_status, place) AS last_status,
       arg_max(late, place) FILTER (late IS NOT NULL) AS latest_minutes_late, max(late) AS max_minutes_late
FROM n GROUP BY ALL
