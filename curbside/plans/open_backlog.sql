SELECT Region AS region, CAST(count(*) FILTER (WHERE StatusCategory = 'Open') AS BIGINT) AS open_requests FROM reporting_wide GROUP BY Region
