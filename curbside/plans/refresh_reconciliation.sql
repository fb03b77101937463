SELECT o.outcome, CAST(coalesce(c.n, 0) AS BIGINT) AS requests
FROM (VALUES ('deleted_in_feed'), ('export_only'), ('feed_only'), ('status_matches'), ('status_differs')) o(outcome)
LEFT JOIN (
  SELECT outcome, count(*) AS n FROM (
    SELECT CASE WHEN w.is_deleted THEN 'deleted_in_feed'
                WHEN w.service_request_number IS NULL THEN 'export_only'
                WHEN e.id IS NULL THEN 'feed_only'
                WHEN EXISTS (SELECT 1 FROM clean_requests c2
                             WHERE c2.service_request_number = w.service_request_number AND c2.status = w.status_stripped)
                  THEN 'status_matches'
                ELSE 'status_differs' END AS outcome
    FROM (SELECT DISTINCT service_request_number AS id FROM clean_requests) e
    FULL OUTER JOIN feed_winners w ON w.service_request_number = e.id)
  GROUP BY outcome) c ON c.outcome = o.outcome
