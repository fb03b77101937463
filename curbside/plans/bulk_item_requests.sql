SELECT CAST(year(CreatedDateOnly) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS requests,
  CAST(sum(RequestCount) FILTER (WHERE ViolationType = 'Bulk Items') AS BIGINT) AS bulk_requests,
  sum(RequestCount) FILTER (WHERE ViolationType = 'Bulk Items') * 1.0 / count(*) AS bulk_share
FROM reporting_wide WHERE CreatedDateOnly IS NOT NULL GROUP BY 1
