SELECT Region AS region, CAST(count(*) AS BIGINT) AS requests,
  CAST(sum(RequestCount) FILTER (WHERE TypeCategory = 'Hazardous') AS BIGINT) AS hazmat_requests
FROM reporting_wide GROUP BY Region
