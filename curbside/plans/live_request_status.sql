SELECT service_request_number,
  CASE WHEN status_stripped IS NULL OR status_stripped = '' THEN 'Unknown' ELSE status_stripped END AS status,
  updated_at, CAST(versions AS BIGINT) AS versions
FROM feed_winners WHERE NOT is_deleted
