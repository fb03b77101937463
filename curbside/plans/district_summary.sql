SELECT CouncilDistrict AS district, CAST(count(*) AS BIGINT) AS requests,
  count(*) FILTER (WHERE IsClosed) * 1.0 / count(*) AS closure_rate,
  CAST(count(*) FILTER (WHERE StatusCategory = 'Open') AS BIGINT) AS open_requests,
  CASE WHEN count(*) FILTER (WHERE year(CreatedDateOnly) = 2022) > 0 THEN (coalesce(count(*) FILTER (WHERE year(CreatedDateOnly) = 2025), 0) - count(*) FILTER (WHERE year(CreatedDateOnly) = 2022)) * 1.0 / count(*) FILTER (WHERE year(CreatedDateOnly) = 2022) END AS change
FROM reporting_wide GROUP BY CouncilDistrict
