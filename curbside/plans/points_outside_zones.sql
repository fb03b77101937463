SELECT c.service_request_number, c.latitude, c.longitude, c.zip_code
FROM clean_requests c
LEFT JOIN point_zones pz ON pz.layer = 'zip' AND pz.px = c.longitude AND pz.py = c.latitude
WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL AND pz.zone_id IS NULL
