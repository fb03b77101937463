SELECT m.month, monthname(make_date(2000, m.month, 1)) AS month_name, a.requests_2022, a.requests_2025
FROM (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m
LEFT JOIN (SELECT month(CreatedDateOnly) AS month,
    CAST(sum(RequestCount) FILTER (WHERE year(CreatedDateOnly) = 2022) AS BIGINT) AS requests_2022,
    CAST(sum(RequestCount) FILTER (WHERE year(CreatedDateOnly) = 2025) AS BIGINT) AS requests_2025
  FROM reporting_wide WHERE year(CreatedDateOnly) IN (2022, 2025) GROUP BY 1) a ON a.month = m.month
