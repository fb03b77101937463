SELECT region, location_type, requests, rank FROM (
  SELECT region, location_type, requests, CAST(dense_rank() OVER (PARTITION BY region ORDER BY requests DESC) AS INTEGER) AS rank
  FROM (SELECT Region AS region, LocationType AS location_type, CAST(count(*) AS BIGINT) AS requests FROM reporting_wide GROUP BY 1, 2))
WHERE rank <= 1
