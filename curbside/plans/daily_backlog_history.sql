SELECT d.day, count(o.request) AS open_requests,
  count(o.request) FILTER (WHERE NOT o.open_before) AS joined,
  (SELECT count(*) FROM open_at_end y WHERE y.day = d.day - 1) - count(o.request) FILTER (WHERE o.open_before) AS left_backlog
FROM history_days d
LEFT JOIN (
  SELECT t.day, t.request, y.request IS NOT NULL AS open_before
  FROM open_at_end t
  LEFT JOIN open_at_end y ON y.request = t.request AND y.day = t.day - 1
) o ON o.day = d.day
GROUP BY d.day
