SELECT column_name,
  round_even(nulls * 100.0 / rows * 100.0, 0) / 100.0 AS null_pct,
  CASE WHEN pos <= 5 THEN CAST(pos AS INTEGER) END AS missing_rank,
  CAST(rows AS BIGINT) AS rows, 20 AS columns,
  round_even(null_rows * 100.0 / rows * 100.0, 0) / 100.0 AS null_row_pct,
  CAST(duplicate_rows AS BIGINT) AS duplicate_rows
FROM (
  SELECT *, row_number() OVER (ORDER BY round_even(nulls * 100.0 / rows * 100.0, 0) DESC, column_name) AS pos
  FROM (
    SELECT u.column_name, u.nulls, t.rows, t.null_rows, t.duplicate_rows
    FROM (
      SELECT count(*) AS rows,
        count(*) FILTER (WHERE service_request_number IS NULL OR created_ts IS NULL OR method_received IS NULL OR status IS NULL
          OR location IS NULL OR x_value IS NULL OR y_value IS NULL OR latitude IS NULL OR longitude IS NULL OR latitude_longitude IS NULL
          OR zip_code IS NULL OR council_district IS NULL OR police_precinct IS NULL OR violation_location IS NULL OR dump_description IS NULL
          OR year IS NULL OR month IS NULL OR day IS NULL OR weekday IS NULL OR hour IS NULL) AS null_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_requests)) AS duplicate_rows
      FROM clean_requests
    ) t,
    (UNPIVOT (SELECT
        count(*) FILTER (WHERE service_request_number IS NULL) AS service_request_number,
        count(*) FILTER (WHERE created_ts IS NULL) AS created_ts,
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
        count(*) FILTER (WHERE violation_location IS NULL) AS violation_location,
        count(*) FILTER (WHERE dump_description IS NULL) AS dump_description,
        count(*) FILTER (WHERE year IS NULL) AS year,
        count(*) FILTER (WHERE month IS NULL) AS month,
        count(*) FILTER (WHERE day IS NULL) AS day,
        count(*) FILTER (WHERE weekday IS NULL) AS weekday,
        count(*) FILTER (WHERE hour IS NULL) AS hour
      FROM clean_requests) ON COLUMNS(*) INTO NAME column_name VALUE nulls) u
  )
)
