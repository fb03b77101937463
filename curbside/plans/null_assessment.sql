-- community_reporting_area is dropped by cleaning: -1 marks it, giving NULL rates.
SELECT r.column_name,
  r.nulls * 100.0 / t.rows AS raw_null_pct,
  CASE WHEN c.nulls >= 0 THEN c.nulls * 100.0 / t.rows END AS clean_null_pct,
  CASE WHEN c.nulls >= 0 THEN 100.0 - c.nulls * 100.0 / t.rows END AS completeness_pct
FROM (SELECT count(*) AS rows FROM raw_tokens) t,
  (UNPIVOT (SELECT
    count(*) FILTER (WHERE service_request_number IS NULL) AS service_request_number,
    count(*) FILTER (WHERE created_date IS NULL) AS created_date,
    count(*) FILTER (WHERE method_received IS NULL) AS method_received,
    count(*) FILTER (WHERE status IS NULL) AS status,
    count(*) FILTER (WHERE location IS NULL) AS location,
    count(*) FILTER (WHERE x_value IS NULL) AS x_value,
    count(*) FILTER (WHERE y_value IS NULL) AS y_value,
    count(*) FILTER (WHERE latitude IS NULL) AS latitude,
    count(*) FILTER (WHERE longitude IS NULL) AS longitude,
    count(*) FILTER (WHERE latitude_longitude IS NULL) AS latitude_longitude,
    count(*) FILTER (WHERE zip_code IS NULL) AS zip_code,
    count(*) FILTER (WHERE council_district IS NULL) AS council_district,
    count(*) FILTER (WHERE police_precinct IS NULL) AS police_precinct,
    count(*) FILTER (WHERE community_reporting_area IS NULL) AS community_reporting_area,
    count(*) FILTER (WHERE violation_location IS NULL) AS violation_location,
    count(*) FILTER (WHERE dump_description IS NULL) AS dump_description
  FROM raw_tokens) ON COLUMNS(*) INTO NAME column_name VALUE nulls) r
LEFT JOIN (UNPIVOT (SELECT
    count(*) FILTER (WHERE service_request_number IS NULL) AS service_request_number,
    count(*) FILTER (WHERE created_ts IS NULL) AS created_date,
    count(*) FILTER (WHERE method_received IS NULL) AS method_received,
    count(*) FILTER (WHERE status IS NULL) AS status,
    count(*) FILTER (WHERE location IS NULL) AS location,
    count(*) FILTER (WHERE x_value IS NULL) AS x_value,
    count(*) FILTER (WHERE y_value IS NULL) AS y_value,
    count(*) FILTER (WHERE latitude IS NULL) AS latitude,
    count(*) FILTER (WHERE longitude IS NULL) AS longitude,
    count(*) FILTER (WHERE latitude_longitude IS NULL) AS latitude_longitude,
    count(*) FILTER (WHERE zip_code IS NULL) AS zip_code,
    count(*) FILTER (WHERE council_district IS NULL) AS council_district,
    count(*) FILTER (WHERE police_precinct IS NULL) AS police_precinct,
    CAST(-1 AS BIGINT) AS community_reporting_area,
    count(*) FILTER (WHERE violation_location IS NULL) AS violation_location,
    count(*) FILTER (WHERE dump_description IS NULL) AS dump_description
  FROM clean_requests) ON COLUMNS(*) INTO NAME column_name VALUE nulls) c ON c.column_name = r.column_name
