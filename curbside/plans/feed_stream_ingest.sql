SELECT service_request_number, updated_at, is_deleted,
  NULLIF(regexp_replace(status, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS status,
  CASE WHEN regexp_full_match(created_date, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})') THEN try_strptime(created_date, '%m/%d/%Y %H:%M') END AS created_ts,
  NULLIF(regexp_extract(zip_code, '[0-9]{5}'), '') AS zip_code,
  CASE WHEN regexp_full_match(regexp_replace(latitude, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(latitude, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(latitude, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DOUBLE) END AS latitude,
  CASE WHEN regexp_full_match(regexp_replace(longitude, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(longitude, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(longitude, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DOUBLE) END AS longitude,
  CAST(batch_id AS BIGINT) AS first_batch_id
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY service_request_number, updated_at, status, is_deleted, created_date, method_received, zip_code, latitude, longitude, violation_location, dump_description ORDER BY batch_id, feed_row_id) AS rn FROM request_feed) WHERE rn = 1)
