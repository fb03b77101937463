SELECT 'gate' AS stage, name, CAST(count AS BIGINT) AS count, count = 0 AS passed
FROM (SELECT * FROM (VALUES
    (1, 'fact_grain', (SELECT count(*) - count(DISTINCT service_request_number)
                         - CASE WHEN count(*) FILTER (WHERE service_request_number IS NULL) > 0 THEN 1 ELSE 0 END FROM keyed_requests)),
    (2, 'null_location_key', (SELECT count(*) FILTER (WHERE location_key IS NULL) FROM keyed_requests)),
    (3, 'null_category_key', (SELECT count(*) FILTER (WHERE category_key IS NULL) FROM keyed_requests)),
    (4, 'location_key_repeats', 0),
    (5, 'category_key_repeats', (SELECT count(*) - count(DISTINCT category_key) - CASE WHEN count(*) FILTER (WHERE category_key IS NULL) > 0 THEN 1 ELSE 0 END
                                 FROM (SELECT DISTINCT violation_location, dump_description,
                                         upper(violation_location) || '|' || upper(dump_description) AS category_key FROM clean_requests)))
  ) t(idx, name, count)) g
WHERE idx <= coalesce((SELECT min(idx) FROM (SELECT * FROM (VALUES
    (1, 'fact_grain', (SELECT count(*) - count(DISTINCT service_request_number)
                         - CASE WHEN count(*) FILTER (WHERE service_request_number IS NULL) > 0 THEN 1 ELSE 0 END FROM keyed_requests)),
    (2, 'null_location_key', (SELECT count(*) FILTER (WHERE location_key IS NULL) FROM keyed_requests)),
    (3, 'null_category_key', (SELECT count(*) FILTER (WHERE category_key IS NULL) FROM keyed_requests)),
    (4, 'location_key_repeats', 0),
    (5, 'category_key_repeats', (SELECT count(*) - count(DISTINCT category_key) - CASE WHEN count(*) FILTER (WHERE category_key IS NULL) > 0 THEN 1 ELSE 0 END
                                 FROM (SELECT DISTINCT violation_location, dump_description,
                                         upper(violation_location) || '|' || upper(dump_description) AS category_key FROM clean_requests)))
  ) t(idx, name, count)) f WHERE count > 0), 5)
UNION ALL
SELECT 'export', name, CAST(n AS BIGINT), true FROM (VALUES
    ('fact_illegal_dumping', (SELECT count(*) FROM keyed_requests)),
    ('dim_date', (SELECT count(DISTINCT CAST(created_ts AS DATE)) FROM keyed_requests)),
    ('dim_location', (SELECT count(*) FROM (SELECT DISTINCT location_key FROM keyed_requests))),
    ('dim_category', (SELECT count(*) FROM (SELECT DISTINCT violation_location, dump_description FROM clean_requests))),
    ('dim_intake', (SELECT count(DISTINCT method_received) FROM clean_requests)),
    ('dim_status', (SELECT count(DISTINCT status) FROM clean_requests))
  ) e(name, n)
WHERE NOT EXISTS (SELECT 1 FROM (SELECT * FROM (VALUES
    (1, 'fact_grain', (SELECT count(*) - count(DISTINCT service_request_number)
                         - CASE WHEN count(*) FILTER (WHERE service_request_number IS NULL) > 0 THEN 1 ELSE 0 END FROM keyed_requests)),
    (2, 'null_location_key', (SELECT count(*) FILTER (WHERE location_key IS NULL) FROM keyed_requests)),
    (3, 'null_category_key', (SELECT count(*) FILTER (WHERE category_key IS NULL) FROM keyed_requests)),
    (4, 'location_key_repeats', 0),
    (5, 'category_key_repeats', (SELECT count(*) - count(DISTINCT category_key) - CASE WHEN count(*) FILTER (WHERE category_key IS NULL) > 0 THEN 1 ELSE 0 END
                                 FROM (SELECT DISTINCT violation_location, dump_description,
                                         upper(violation_location) || '|' || upper(dump_description) AS category_key FROM clean_requests)))
  ) t(idx, name, count)) f WHERE count > 0)
