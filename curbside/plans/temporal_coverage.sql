SELECT y.year, CAST(coalesce(a.n, 0) AS BIGINT) AS requests, coalesce(a.n, 0) >= 50 AS sufficient
FROM (SELECT DISTINCT CAST(year(Date) AS INTEGER) AS year FROM calendar) y
LEFT JOIN (SELECT year(CreatedDateOnly) AS year, count(*) AS n FROM reporting_wide WHERE CreatedDateOnly IS NOT NULL GROUP BY 1) a ON a.year = y.year
