SELECT dump_type, base, current, change, sufficient_baseline,
  CASE WHEN sufficient_baseline = 'Yes' THEN CAST(dense_rank() OVER (PARTITION BY sufficient_baseline = 'Yes' ORDER BY change DESC) AS INTEGER) END AS rank
FROM (SELECT dump_type, base, current, CASE WHEN base > 0 THEN (coalesce(current, 0) - base) * 1.0 / base END AS change, CASE WHEN base >= 50 THEN 'Yes' ELSE 'No' END AS sufficient_baseline
  FROM (SELECT DumpType AS dump_type,
          CAST(sum(RequestCount) FILTER (WHERE year(CreatedDateOnly) = 2022) AS BIGINT) AS base,
          CAST(sum(RequestCount) FILTER (WHERE year(CreatedDateOnly) = 2025) AS BIGINT) AS current
        FROM reporting_wide GROUP BY DumpType))
