SELECT CAST(row_number() OVER (ORDER BY hazmat_requests DESC, zip) AS INTEGER) AS rank, zip, hazmat_requests
FROM (SELECT ZIPCode AS zip, CAST(count(*) AS BIGINT) AS hazmat_requests FROM reporting_wide
      WHERE ZIPCode IS NOT NULL AND TypeCategory = 'Hazardous' GROUP BY 1)
ORDER BY hazmat_requests DESC, zip LIMIT 10
