SELECT CAST(row_number() OVER (ORDER BY change, zip NULLS FIRST) AS INTEGER) AS position, zip, base, current, change
FROM (SELECT zip, base, current, CASE WHEN base > 0 THEN (coalesce(current, 0) - base) * 1.0 / base END AS change FROM (
  SELECT ZIPCode AS zip,
    CAST(sum(RequestCount) FILTER (WHERE year(CreatedDateOnly) = 2022) AS BIGINT) AS base,
    CAST(sum(RequestCount) FILTER (WHERE year(CreatedDateOnly) = 2025) AS BIGINT) AS current
  FROM reporting_wide GROUP BY ZIPCode) WHERE base >= 50)
ORDER BY change, zip NULLS FIRST LIMIT 10
