SELECT window_start, CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS on_time,
  CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late
FROM (SELECT date_trunc('hour', v.updated_at) AS window_start, coalesce(v.updated_at < m.watermark, false) AS late
      FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY service_request_number, updated_at, status, is_deleted, created_date, method_received, zip_code, latitude, longitude, violation_location, dump_description ORDER BY batch_id, feed_row_id) AS rn FROM request_feed) WHERE rn = 1) v
      JOIN (SELECT batch_id,
              max(max_updated_at) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 72 HOUR AS watermark
            FROM (SELECT batch_id, max(updated_at) AS max_updated_at FROM request_feed GROUP BY batch_id)) m
        ON m.batch_id = v.batch_id)
GROUP BY window_start
