SELECT CAST(CASE grouping(Region, CouncilDistrict, ZIPCode) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
  Region AS region, CouncilDistrict AS district, ZIPCode AS zip, CAST(count(*) AS BIGINT) AS requests
FROM reporting_wide GROUP BY ROLLUP (Region, CouncilDistrict, ZIPCode)
