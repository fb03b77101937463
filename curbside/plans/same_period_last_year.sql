SELECT year_month, requests, prior_requests,
  CASE WHEN prior_requests > 0 THEN (requests - prior_requests) * 1.0 / prior_requests END AS change
FROM (SELECT year_month, requests, lag(requests, 12) OVER (ORDER BY year_month) AS prior_requests FROM (
  SELECT m.year_month, CAST(coalesce(a.n, 0) AS BIGINT) AS requests
  FROM (SELECT DISTINCT strftime(Date, '%Y-%m') AS year_month FROM calendar) m
  LEFT JOIN (SELECT strftime(CreatedDateOnly, '%Y-%m') AS ym, count(*) AS n FROM reporting_wide WHERE CreatedDateOnly IS NOT NULL GROUP BY 1) a
  ON a.ym = m.year_month))
