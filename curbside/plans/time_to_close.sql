SELECT service_request_number, created_ts, first_closed_at,
  datediff('microsecond', created_ts, first_closed_at) / 3600000000.0 AS hours_to_close
FROM (SELECT service_request_number,
        min(CASE WHEN regexp_full_match(created_date, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})') THEN try_strptime(created_date, '%m/%d/%Y %H:%M') END) AS created_ts,
        min(updated_at) FILTER (WHERE NOT is_deleted AND upper(status_stripped) IN (SELECT upper(regexp_replace(source_value, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) FROM category_map WHERE dimension = 'status' AND is_closed)) AS first_closed_at
      FROM feed_rows GROUP BY service_request_number)
WHERE created_ts IS NOT NULL AND first_closed_at IS NOT NULL
