SELECT base, current, CASE WHEN base > 0 THEN (coalesce(current, 0) - base) * 1.0 / base END AS change FROM (
  SELECT CAST(sum(RequestCount) FILTER (WHERE year(CreatedDateOnly) = 2022) AS BIGINT) AS base,
         CAST(sum(RequestCount) FILTER (WHERE year(CreatedDateOnly) = 2025) AS BIGINT) AS current
  FROM reporting_wide)
