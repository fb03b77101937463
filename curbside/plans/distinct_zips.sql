SELECT CAST(count(DISTINCT coalesce(ZIPCode, '<null>')) AS BIGINT) AS distinct_zips FROM dim_geography
