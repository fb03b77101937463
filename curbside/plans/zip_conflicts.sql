SELECT c.service_request_number, c.latitude, c.longitude, c.zip_code, z.zip_containing
FROM clean_requests c
JOIN (
  SELECT px, py, min(zone_id) AS zip_containing, list(zone_id) AS zone_ids
  FROM (
    SELECT px, py, boundary_id, zone_id
    FROM ring_crossings
    WHERE layer = 'zip'
    GROUP BY px, py, boundary_id, zone_id
    HAVING bool_or(inside AND ring_no = 1) AND NOT bool_or(inside AND ring_no > 1)
  )
  GROUP BY px, py
) z ON z.px = c.longitude AND z.py = c.latitude
WHERE c.zip_code IS NOT NULL AND NOT list_contains(z.zone_ids, c.zip_code)
