SELECT Region AS region,
  CAST(count(*) FILTER (WHERE CreatedDateOnly IS NOT NULL AND isodow(CreatedDateOnly) = 5 AND Hour BETWEEN 0 AND 4) AS BIGINT) AS requests,
  CASE WHEN count(*) FILTER (WHERE CreatedDateOnly IS NOT NULL) > 0 THEN
    count(*) FILTER (WHERE CreatedDateOnly IS NOT NULL AND isodow(CreatedDateOnly) = 5 AND Hour BETWEEN 0 AND 4) * 1.0
      / count(*) FILTER (WHERE CreatedDateOnly IS NOT NULL) END AS share
FROM reporting_wide GROUP BY Region
