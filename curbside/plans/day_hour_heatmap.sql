SELECT g.weekday, dayname(DATE '2024-01-01' + (g.weekday - 1)) AS weekday_name, g.hour, CAST(coalesce(a.n, 0) AS BIGINT) AS requests
FROM (SELECT CAST(w.range AS INTEGER) AS weekday, CAST(h.range AS INTEGER) AS hour FROM range(1, 8) w, range(0, 24) h) g
LEFT JOIN (SELECT isodow(CreatedDateOnly) AS weekday, Hour AS hour, count(*) AS n FROM reporting_wide
           WHERE CreatedDateOnly IS NOT NULL GROUP BY 1, 2) a ON a.weekday = g.weekday AND a.hour = g.hour
