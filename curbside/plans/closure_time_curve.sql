, watched AS (
  SELECT service_request_number,
    min(CASE WHEN regexp_full_match(created_date, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})') THEN try_strptime(created_date, '%m/%d/%Y %H:%M') END) AS created_ts,
    min(updated_at) FILTER (WHERE NOT is_deleted AND upper(status_stripped) IN (SELECT upper(source_value) FROM category_map WHERE dimension = 'status' AND is_closed)) AS closed_at
  FROM feed_rows GROUP BY service_request_number
), ages AS (
  SELECT coalesce(nullif(regexp_replace(w.dump_description, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), ''), 'Unknown') AS dump_description,
    CAST(greatest(0, floor(epoch(coalesce(closed_at, CASE WHEN w.is_deleted THEN w.updated_at END, (SELECT max(updated_at) FROM request_feed)) - created_ts) / 86400)) AS INT) AS day,
    closed_at IS NOT NULL AS closed
  FROM watched JOIN feed_winners w USING (service_request_number) WHERE created_ts IS NOT NULL
), steps AS (
  SELECT a.dump_description, a.day, count(*) FILTER (WHERE a.closed) AS closed,
    (SELECT count(*) FROM ages b WHERE b.dump_description = a.dump_description AND b.day >= a.day) AS at_risk
  FROM ages a GROUP BY a.dump_description, a.day HAVING count(*) FILTER (WHERE a.closed) > 0
)
SELECT s.dump_description, s.day, s.at_risk, s.closed,
  (SELECT product(1 - e.closed / e.at_risk) FROM steps e WHERE e.dump_description = s.dump_description AND e.day <= s.day) AS share_open
FROM steps s
