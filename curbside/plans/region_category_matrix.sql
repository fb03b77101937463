SELECT CAST(grouping(Region, TypeCategory) AS INTEGER) AS level, Region AS region, TypeCategory AS type_category,
  CAST(count(*) AS BIGINT) AS requests
FROM reporting_wide GROUP BY CUBE (Region, TypeCategory)
