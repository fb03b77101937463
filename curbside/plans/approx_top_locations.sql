SELECT location_key, CAST(n AS DOUBLE) AS est_requests FROM (
  SELECT location_key, count(*) AS n FROM keyed_requests WHERE location_key IS NOT NULL GROUP BY location_key)
WHERE n >= (SELECT count(*) FROM keyed_requests) * 0.005
ORDER BY n DESC, location_key LIMIT 20
