SELECT defect, CAST(rows AS BIGINT) AS rows FROM (UNPIVOT (SELECT
    count(*) FILTER (WHERE created_date IS NULL) AS missing_created_date,
    count(*) FILTER (WHERE created_date IS NOT NULL AND created_ts IS NULL) AS bad_created_date,
    count(*) FILTER (WHERE lat = 0 AND lon = 0) AS null_island,
    count(*) FILTER (WHERE (latitude IS NOT NULL AND lat IS NULL) OR (longitude IS NOT NULL AND lon IS NULL)) AS bad_coordinate,
    count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing_coordinate,
    count(*) FILTER (WHERE zip_code IS NULL) AS zip_missing,
    count(*) FILTER (WHERE zip_code IS NOT NULL AND zip_clean IS NULL) AS zip_unusable,
    count(*) FILTER (WHERE zip_clean IS NOT NULL AND zip_clean <> zip_stripped) AS zip_reformatted,
    count(*) FILTER (WHERE council_district IS NOT NULL AND district_clean IS NULL) AS district_unusable,
    count(*) FILTER (WHERE district_clean IS NOT NULL AND CAST(district_clean AS VARCHAR) <> district_stripped) AS district_reformatted,
    count(*) FILTER (WHERE padded) AS padded_text
  FROM (SELECT *,
      CASE WHEN district_num = floor(district_num) THEN TRY_CAST(district_num AS BIGINT) END AS district_clean
    FROM (SELECT created_date, latitude, longitude, zip_code, council_district,
        CASE WHEN regexp_full_match(created_date, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})') THEN try_strptime(created_date, '%m/%d/%Y %H:%M') END AS created_ts,
        CASE WHEN regexp_full_match(regexp_replace(latitude, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(latitude, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(latitude, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DOUBLE) END AS lat,
        CASE WHEN regexp_full_match(regexp_replace(longitude, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(longitude, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(longitude, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DOUBLE) END AS lon,
        NULLIF(regexp_extract(zip_code, '[0-9]{5}'), '') AS zip_clean,
        regexp_replace(zip_code, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS zip_stripped,
        regexp_replace(council_district, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS district_stripped,
        CASE WHEN regexp_full_match(regexp_replace(council_district, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(council_district, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(council_district, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DOUBLE) END AS district_num,
        coalesce(regexp_matches(service_request_number, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]$') OR regexp_matches(created_date, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]$') OR regexp_matches(method_received, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]$') OR regexp_matches(status, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]$') OR regexp_matches(location, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]$') OR regexp_matches(x_value, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]$') OR regexp_matches(y_value, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]$') OR regexp_matches(latitude, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]$') OR regexp_matches(longitude, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]$') OR regexp_matches(latitude_longitude, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]$') OR regexp_matches(zip_code, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]$') OR regexp_matches(council_district, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]$') OR regexp_matches(police_precinct, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]$') OR regexp_matches(community_reporting_area, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]$') OR regexp_matches(violation_location, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]$') OR regexp_matches(dump_description, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]$'), false) AS padded
      FROM raw_tokens)))
  ON COLUMNS(*) INTO NAME defect VALUE rows)
