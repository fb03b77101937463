SELECT violation_type, base, current, change, overall_change,
  coalesce((change > 0 AND overall_change < 0) OR (change < 0 AND overall_change > 0), false) AS counter_trend
FROM (SELECT violation_type, base, current, CASE WHEN base > 0 THEN (coalesce(current, 0) - base) * 1.0 / base END AS change,
        (SELECT CASE WHEN count(*) FILTER (WHERE year(CreatedDateOnly) = 2022) > 0 THEN (coalesce(count(*) FILTER (WHERE year(CreatedDateOnly) = 2025), 0) - count(*) FILTER (WHERE year(CreatedDateOnly) = 2022)) * 1.0 / count(*) FILTER (WHERE year(CreatedDateOnly) = 2022) END FROM reporting_wide) AS overall_change
      FROM (SELECT ViolationType AS violation_type,
              CAST(sum(RequestCount) FILTER (WHERE year(CreatedDateOnly) = 2022) AS BIGINT) AS base,
              CAST(sum(RequestCount) FILTER (WHERE year(CreatedDateOnly) = 2025) AS BIGINT) AS current
            FROM reporting_wide GROUP BY ViolationType))
