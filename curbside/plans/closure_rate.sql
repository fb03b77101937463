SELECT Region AS region, CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE IsClosed) AS BIGINT) AS closed,
  count(*) FILTER (WHERE IsClosed) * 1.0 / count(*) AS closure_rate FROM reporting_wide GROUP BY Region
