-- Feed versions with normalised status and the winning version per request.
feed_rows AS (
  SELECT *,
    regexp_replace(status, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS status_stripped
  FROM request_feed
),
feed_winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY service_request_number
                                 ORDER BY updated_at DESC, batch_id DESC, feed_row_id DESC) AS rn,
      count(*) OVER (PARTITION BY service_request_number) AS versions
    FROM feed_rows
  ) WHERE rn = 1
),
-- Validity intervals of every request's versions, and the requests open at each day's end.
status_intervals AS (
  SELECT service_request_number, updated_at AS valid_from, is_deleted,
    lead(updated_at) OVER (PARTITION BY service_request_number ORDER BY updated_at) AS valid_to,
    CASE WHEN status_stripped IS NULL OR status_stripped = '' THEN 'Unknown' ELSE status_stripped END AS status
  FROM (SELECT *, row_number() OVER (PARTITION BY service_request_number, updated_at ORDER BY batch_id DESC, feed_row_id DESC) AS rn
        FROM feed_rows)
  WHERE rn = 1
),
history_days AS (
  SELECT CAST(unnest(generate_series(min(CAST(valid_from AS DATE)), max(CAST(valid_from AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM status_intervals
),
open_at_end AS (
  SELECT d.day, i.service_request_number AS request
  FROM history_days d
  JOIN status_intervals i ON i.valid_from < d.day + INTERVAL 1 DAY AND (i.valid_to IS NULL OR i.valid_to >= d.day + INTERVAL 1 DAY)
  WHERE NOT i.is_deleted
    AND upper(i.status) IN (SELECT upper(source_value) FROM category_map WHERE dimension = 'status' AND class_name = 'Open')
)
