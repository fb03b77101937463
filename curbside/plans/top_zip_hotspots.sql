SELECT CAST(row_number() OVER (ORDER BY requests DESC, zip) AS INTEGER) AS rank, zip, requests
FROM (SELECT ZIPCode AS zip, CAST(count(*) AS BIGINT) AS requests FROM reporting_wide WHERE ZIPCode IS NOT NULL GROUP BY 1)
ORDER BY requests DESC, zip LIMIT 10
