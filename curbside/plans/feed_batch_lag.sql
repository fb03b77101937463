SELECT b.batch_id, count(l.batch_id) AS versions, count(*) FILTER (WHERE l.hours_late > 0) AS late,
  avg(l.hours_late) FILTER (WHERE l.hours_late > 0) AS mean_hours_late,
  max(l.hours_late) FILTER (WHERE l.hours_late > 0) AS max_hours_late
FROM (SELECT DISTINCT batch_id FROM request_feed) b
LEFT JOIN (SELECT v.batch_id, datediff('microsecond', v.updated_at, m.watermark) / 3600000000.0 AS hours_late
      FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY service_request_number, updated_at, status, is_deleted, created_date, method_received, zip_code, latitude, longitude, violation_location, dump_description ORDER BY batch_id, feed_row_id) AS rn FROM request_feed) WHERE rn = 1) v
      JOIN (SELECT batch_id,
              max(max_updated_at) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 72 HOUR AS watermark
            FROM (SELECT batch_id, max(updated_at) AS max_updated_at FROM request_feed GROUP BY batch_id)) m
        ON m.batch_id = v.batch_id) l ON l.batch_id = b.batch_id
GROUP BY b.batch_id
