SELECT NULLIF(regexp_extract(zip_code, '[0-9]{5}'), '') AS zip,
  CAST(count(*) AS BIGINT) AS current_requests,
  CAST(count(*) FILTER (WHERE upper(CASE WHEN status_stripped IS NULL OR status_stripped = '' THEN 'Unknown' ELSE status_stripped END)
     IN (SELECT upper(regexp_replace(source_value, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) FROM category_map WHERE dimension = 'status' AND class_name = 'Open')) AS BIGINT) AS open_requests
FROM feed_winners WHERE NOT is_deleted GROUP BY 1
