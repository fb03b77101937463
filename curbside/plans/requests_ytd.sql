SELECT Date, requests, CAST(sum(requests) OVER (PARTITION BY year(Date) ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ytd
FROM (SELECT c.Date, CAST(d.n AS BIGINT) AS requests FROM calendar c
      LEFT JOIN (SELECT CreatedDateOnly, sum(RequestCount) AS n FROM reporting_wide WHERE CreatedDateOnly IS NOT NULL GROUP BY 1) d
      ON d.CreatedDateOnly = c.Date)
