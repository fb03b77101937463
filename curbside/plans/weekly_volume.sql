SELECT week_start, requests, season, avg(requests) OVER (PARTITION BY year(week_start), season) AS season_avg FROM (
  SELECT w.week_start, CAST(coalesce(a.n, 0) AS BIGINT) AS requests,
    CASE WHEN month(w.week_start) IN (6, 7, 8) THEN 'summer' ELSE 'other' END AS season
  FROM (SELECT CAST(d AS DATE) AS week_start FROM (
          SELECT min(CAST(date_trunc('week', CreatedDateOnly) AS DATE)) AS lo, max(CAST(date_trunc('week', CreatedDateOnly) AS DATE)) AS hi
          FROM reporting_wide WHERE CreatedDateOnly IS NOT NULL) b,
        range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 7 DAY) t(d)) w
  LEFT JOIN (SELECT CAST(date_trunc('week', CreatedDateOnly) AS DATE) AS wk, count(*) AS n FROM reporting_wide
             WHERE CreatedDateOnly IS NOT NULL GROUP BY 1) a ON a.wk = w.week_start)
