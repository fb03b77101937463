SELECT service_request_number, status, zip_code, updated_at, from_feed FROM (
  SELECT coalesce(w.service_request_number, e.service_request_number) AS service_request_number,
    CASE WHEN w.service_request_number IS NOT NULL THEN (CASE WHEN w.status_stripped IS NULL OR w.status_stripped = '' THEN 'Unknown' ELSE w.status_stripped END)
         ELSE e.status END AS status,
    CASE WHEN w.service_request_number IS NOT NULL THEN NULLIF(regexp_extract(w.zip_code, '[0-9]{5}'), '') ELSE e.zip_code END AS zip_code,
    w.updated_at,
    w.service_request_number IS NOT NULL AS from_feed,
    coalesce(w.is_deleted, false) AS deleted
  FROM (SELECT service_request_number, status, zip_code FROM (
          SELECT service_request_number, status, zip_code,
            row_number() OVER (PARTITION BY service_request_number ORDER BY status NULLS FIRST, zip_code NULLS FIRST) AS rn
          FROM clean_requests) WHERE rn = 1) e
  FULL OUTER JOIN feed_winners w ON w.service_request_number = e.service_request_number)
WHERE NOT deleted
