SELECT dump_type, type_category, requests, CAST(dense_rank() OVER (ORDER BY requests DESC) AS INTEGER) AS rank
FROM (SELECT DumpType AS dump_type, TypeCategory AS type_category, CAST(count(*) AS BIGINT) AS requests FROM reporting_wide GROUP BY 1, 2)
