SELECT CAST(row_number() OVER (ORDER BY requests DESC, hour) AS INTEGER) AS rank, hour, requests
FROM (SELECT Hour AS hour, CAST(count(*) AS BIGINT) AS requests FROM reporting_wide WHERE CreatedDateOnly IS NOT NULL GROUP BY 1)
ORDER BY requests DESC, hour LIMIT 3
