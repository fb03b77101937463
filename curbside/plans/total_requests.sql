SELECT CAST(year(CreatedDateOnly) AS INTEGER) AS year, ZIPCode AS zip, CAST(sum(RequestCount) AS BIGINT) AS requests FROM reporting_wide GROUP BY ALL
