SELECT year, source_category, requests, requests * 1.0 / sum(requests) OVER (PARTITION BY year) AS share FROM (
  SELECT CAST(year(CreatedDateOnly) AS INTEGER) AS year, SourceCategory AS source_category, CAST(count(*) AS BIGINT) AS requests
  FROM reporting_wide WHERE CreatedDateOnly IS NOT NULL GROUP BY 1, 2)
