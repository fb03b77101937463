SELECT service_request_number, valid_from,
  lead(valid_from) OVER w AS valid_to, status, is_deleted, lead(valid_from) OVER w IS NULL AS is_current
FROM (SELECT service_request_number, updated_at AS valid_from, CASE WHEN status_stripped IS NULL OR status_stripped = '' THEN 'Unknown' ELSE status_stripped END AS status, is_deleted FROM (
        SELECT *, row_number() OVER (PARTITION BY service_request_number, updated_at ORDER BY batch_id DESC, feed_row_id DESC) AS rn
        FROM feed_rows) WHERE rn = 1)
WINDOW w AS (PARTITION BY service_request_number ORDER BY valid_from)
