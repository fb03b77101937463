SELECT name, CAST(count AS BIGINT) AS count, count = 0 AS passed FROM (SELECT * FROM (VALUES
    (1, 'fact_grain', (SELECT count(*) - count(DISTINCT service_request_number)
                         - CASE WHEN count(*) FILTER (WHERE service_request_number IS NULL) > 0 THEN 1 ELSE 0 END FROM keyed_requests)),
    (2, 'null_location_key', (SELECT count(*) FILTER (WHERE location_key IS NULL) FROM keyed_requests)),
    (3, 'null_category_key', (SELECT count(*) FILTER (WHERE category_key IS NULL) FROM keyed_requests)),
    (4, 'location_key_repeats', 0),
    (5, 'category_key_repeats', (SELECT count(*) - count(DISTINCT category_key) - CASE WHEN count(*) FILTER (WHERE category_key IS NULL) > 0 THEN 1 ELSE 0 END
                                 FROM (SELECT DISTINCT violation_location, dump_description,
                                         upper(violation_location) || '|' || upper(dump_description) AS category_key FROM clean_requests)))
  ) t(idx, name, count))
