SELECT service_request_number, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions, count(*) = 1 AS exact_only
FROM (SELECT service_request_number, created_date, method_received, status, location, x_value, y_value, latitude, longitude,
        latitude_longitude, zip_code, council_district, police_precinct, community_reporting_area, violation_location, dump_description,
        count(*) AS n
      FROM dumping_requests GROUP BY ALL)
GROUP BY service_request_number HAVING sum(n) >= 2
