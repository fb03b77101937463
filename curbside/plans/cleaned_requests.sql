-- Cleaned request table: CTEs raw_tokens .. clean_requests over dumping_requests.
-- Whole-field null markers (and empty fields) become NULL.
raw_tokens AS (
  SELECT
    CASE WHEN service_request_number IN ('', 'NA', 'N/A', 'n/a', 'nan', 'NaN', '-nan', '-NaN', 'None', 'NULL', 'null', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE service_request_number END AS service_request_number,
    CASE WHEN created_date IN ('', 'NA', 'N/A', 'n/a', 'nan', 'NaN', '-nan', '-NaN', 'None', 'NULL', 'null', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE created_date END AS created_date,
    CASE WHEN method_received IN ('', 'NA', 'N/A', 'n/a', 'nan', 'NaN', '-nan', '-NaN', 'None', 'NULL', 'null', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE method_received END AS method_received,
    CASE WHEN status IN ('', 'NA', 'N/A', 'n/a', 'nan', 'NaN', '-nan', '-NaN', 'None', 'NULL', 'null', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE status END AS status,
    CASE WHEN location IN ('', 'NA', 'N/A', 'n/a', 'nan', 'NaN', '-nan', '-NaN', 'None', 'NULL', 'null', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE location END AS location,
    CASE WHEN x_value IN ('', 'NA', 'N/A', 'n/a', 'nan', 'NaN', '-nan', '-NaN', 'None', 'NULL', 'null', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE x_value END AS x_value,
    CASE WHEN y_value IN ('', 'NA', 'N/A', 'n/a', 'nan', 'NaN', '-nan', '-NaN', 'None', 'NULL', 'null', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE y_value END AS y_value,
    CASE WHEN latitude IN ('', 'NA', 'N/A', 'n/a', 'nan', 'NaN', '-nan', '-NaN', 'None', 'NULL', 'null', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE latitude END AS latitude,
    CASE WHEN longitude IN ('', 'NA', 'N/A', 'n/a', 'nan', 'NaN', '-nan', '-NaN', 'None', 'NULL', 'null', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE longitude END AS longitude,
    CASE WHEN latitude_longitude IN ('', 'NA', 'N/A', 'n/a', 'nan', 'NaN', '-nan', '-NaN', 'None', 'NULL', 'null', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE latitude_longitude END AS latitude_longitude,
    CASE WHEN zip_code IN ('', 'NA', 'N/A', 'n/a', 'nan', 'NaN', '-nan', '-NaN', 'None', 'NULL', 'null', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE zip_code END AS zip_code,
    CASE WHEN council_district IN ('', 'NA', 'N/A', 'n/a', 'nan', 'NaN', '-nan', '-NaN', 'None', 'NULL', 'null', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE council_district END AS council_district,
    CASE WHEN police_precinct IN ('', 'NA', 'N/A', 'n/a', 'nan', 'NaN', '-nan', '-NaN', 'None', 'NULL', 'null', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE police_precinct END AS police_precinct,
    CASE WHEN community_reporting_area IN ('', 'NA', 'N/A', 'n/a', 'nan', 'NaN', '-nan', '-NaN', 'None', 'NULL', 'null', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE community_reporting_area END AS community_reporting_area,
    CASE WHEN violation_location IN ('', 'NA', 'N/A', 'n/a', 'nan', 'NaN', '-nan', '-NaN', 'None', 'NULL', 'null', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE violation_location END AS violation_location,
    CASE WHEN dump_description IN ('', 'NA', 'N/A', 'n/a', 'nan', 'NaN', '-nan', '-NaN', 'None', 'NULL', 'null', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dump_description END AS dump_description
  FROM dumping_requests
),
-- Text stripped of Unicode white space; numbers must spell a plain decimal.
clean_parsed AS (
  SELECT
    CASE WHEN regexp_replace(service_request_number, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') IN ('None', 'nan', '') THEN NULL ELSE regexp_replace(service_request_number, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS service_request_number,
    CASE WHEN regexp_replace(method_received, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') IN ('None', 'nan', '') THEN NULL ELSE regexp_replace(method_received, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS method_received,
    CASE WHEN regexp_replace(status, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') IN ('None', 'nan', '') THEN NULL ELSE regexp_replace(status, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS status,
    CASE WHEN regexp_replace(location, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') IN ('None', 'nan', '') THEN NULL ELSE regexp_replace(location, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS location,
    CASE WHEN regexp_replace(x_value, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') IN ('None', 'nan', '') THEN NULL ELSE regexp_replace(x_value, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS x_value,
    CASE WHEN regexp_replace(y_value, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') IN ('None', 'nan', '') THEN NULL ELSE regexp_replace(y_value, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS y_value,
    CASE WHEN regexp_replace(latitude_longitude, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') IN ('None', 'nan', '') THEN NULL ELSE regexp_replace(latitude_longitude, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS latitude_longitude,
    CASE WHEN regexp_replace(police_precinct, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') IN ('None', 'nan', '') THEN NULL ELSE regexp_replace(police_precinct, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS police_precinct,
    CASE WHEN regexp_replace(violation_location, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') IN ('None', 'nan', '') THEN NULL ELSE regexp_replace(violation_location, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS violation_location,
    CASE WHEN regexp_replace(dump_description, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') IN ('None', 'nan', '') THEN NULL ELSE regexp_replace(dump_description, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS dump_description,
    CASE WHEN regexp_full_match(created_date, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})') THEN try_strptime(created_date, '%m/%d/%Y %H:%M') END AS created_ts,
    NULLIF(regexp_extract(zip_code, '[0-9]{5}'), '') AS zip_code,
    CASE WHEN regexp_full_match(regexp_replace(latitude, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(latitude, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DOUBLE) END AS lat0,
    CASE WHEN regexp_full_match(regexp_replace(longitude, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(longitude, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DOUBLE) END AS lon0,
    CASE WHEN regexp_full_match(regexp_replace(council_district, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(council_district, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DOUBLE) END AS district0
  FROM raw_tokens
),
clean_typed AS (
  SELECT *,
    CASE WHEN isfinite(lat0) THEN lat0 END AS lat1,
    CASE WHEN isfinite(lon0) THEN lon0 END AS lon1,
    CASE WHEN isfinite(district0) AND district0 = floor(district0) THEN TRY_CAST(district0 AS BIGINT) END AS council_district
  FROM clean_parsed
),
-- Cleaned values before placeholders replace NULLs; (0, 0) is no point.
clean_unfilled AS (
  SELECT service_request_number, created_ts, method_received, status, location, x_value, y_value,
    CASE WHEN lat1 = 0 AND lon1 = 0 THEN NULL ELSE lat1 END AS latitude,
    CASE WHEN lat1 = 0 AND lon1 = 0 THEN NULL ELSE lon1 END AS longitude,
    latitude_longitude, zip_code, council_district, police_precinct, violation_location, dump_description
  FROM clean_typed
),
clean_requests AS (
  SELECT service_request_number, created_ts,
    coalesce(method_received, 'Unknown') AS method_received,
    coalesce(status, 'Unknown') AS status,
    coalesce(location, 'Unknown') AS location,
    x_value, y_value, latitude, longitude, latitude_longitude, zip_code, council_district,
    coalesce(police_precinct, 'Unknown') AS police_precinct,
    coalesce(violation_location, 'Unknown') AS violation_location,
    coalesce(dump_description, 'Unknown') AS dump_description,
    CAST(year(created_ts) AS INTEGER) AS year,
    CAST(month(created_ts) AS INTEGER) AS month,
    CAST(day(created_ts) AS INTEGER) AS day,
    dayname(created_ts) AS weekday,
    CAST(hour(created_ts) AS INTEGER) AS hour
  FROM clean_unfilled
),
-- Natural keys: rounded coordinates, else the normalised address.
keyed_requests AS (
  SELECT *,
    coalesce(
      CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN
        CAST(round_even(latitude * 10000.0, 0) / 10000.0 AS VARCHAR) || ',' ||
        CAST(round_even(longitude * 10000.0, 0) / 10000.0 AS VARCHAR) END,
      NULLIF(trim(regexp_replace(regexp_replace(upper(location), '[^A-Z0-9 ]+', '', 'g'), ' +', ' ', 'g')), '')
    ) AS location_key,
    upper(violation_location) || '|' || upper(dump_description) AS category_key
  FROM clean_requests
)
