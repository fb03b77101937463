SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE zip_source = 'given') AS BIGINT) AS given,
  CAST(count(*) FILTER (WHERE zip_source = 'imputed') AS BIGINT) AS imputed,
  CAST(count(*) FILTER (WHERE zip_source = 'missing') AS BIGINT) AS missing,
  count(*) FILTER (WHERE zip_source = 'given') * 100.0 / count(*) AS pct_before,
  count(*) FILTER (WHERE zip_source IN ('given', 'imputed')) * 100.0 / count(*) AS pct_after,
  CAST(count(*) FILTER (WHERE zip_source = 'missing' AND latitude IS NOT NULL AND longitude IS NOT NULL) AS BIGINT) AS missing_with_coordinates
FROM enriched_requests
