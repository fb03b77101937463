SELECT c.service_request_number,
  coalesce(c.council_district, TRY_CAST(d.zone_id AS BIGINT)) AS council_district,
  CASE WHEN c.council_district IS NOT NULL THEN 'given' WHEN d.zone_id IS NOT NULL THEN 'imputed' ELSE 'missing' END AS district_source,
  coalesce(c.police_precinct, p.zone_id) AS police_precinct,
  CASE WHEN c.police_precinct IS NOT NULL THEN 'given' WHEN p.zone_id IS NOT NULL THEN 'imputed' ELSE 'missing' END AS precinct_source
FROM clean_unfilled c
LEFT JOIN point_zones d ON d.layer = 'council_district' AND d.px = c.longitude AND d.py = c.latitude
LEFT JOIN point_zones p ON p.layer = 'police_precinct' AND p.px = c.longitude AND p.py = c.latitude
