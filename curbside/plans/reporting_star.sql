-- Reporting star over enriched_requests: classed dimensions with surrogate keys
-- and the wide fact (keys plus every dimension attribute).
class_map AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dimension, source_value ORDER BY map_id) AS rn
    FROM category_map
  ) WHERE rn = 1
),
dim_geography AS (
  SELECT CAST(row_number() OVER (ORDER BY ZIPCode NULLS FIRST, CouncilDistrict NULLS FIRST, Region NULLS FIRST) AS INTEGER) AS GeographyKey,
    ZIPCode, CouncilDistrict, Region, 'Port Alder' AS City, 'WA' AS State
  FROM (SELECT DISTINCT zip AS ZIPCode, council_district AS CouncilDistrict, police_precinct AS Region FROM enriched_requests)
),
dim_dump_type AS (
  SELECT CAST(row_number() OVER (ORDER BY v.DumpType) AS INTEGER) AS CategoryKey, v.DumpType,
    CASE WHEN m.source_value IS NOT NULL THEN m.violation_type ELSE 'Other' END AS ViolationType,
    coalesce(m.class_name, 'Other') AS TypeCategory
  FROM (SELECT DISTINCT dump_description AS DumpType FROM enriched_requests) v
  LEFT JOIN class_map m ON m.dimension = 'dump_type' AND m.source_value = v.DumpType
),
dim_dump_location AS (
  SELECT CAST(row_number() OVER (ORDER BY v.LocationType) AS INTEGER) AS CategoryKey, v.LocationType,
    coalesce(m.class_name, 'Other') AS LocationCategory
  FROM (SELECT DISTINCT violation_location AS LocationType FROM enriched_requests) v
  LEFT JOIN class_map m ON m.dimension = 'dump_location' AND m.source_value = v.LocationType
),
dim_status_class AS (
  SELECT CAST(row_number() OVER (ORDER BY v.Status) AS INTEGER) AS StatusKey, v.Status,
    coalesce(m.class_name, 'Other') AS StatusCategory,
    coalesce(m.is_closed, false) AS IsClosed
  FROM (SELECT DISTINCT status AS Status FROM enriched_requests) v
  LEFT JOIN class_map m ON m.dimension = 'status' AND m.source_value = v.Status
),
dim_request_source AS (
  SELECT CAST(row_number() OVER (ORDER BY v.Source) AS INTEGER) AS IntakeKey, v.Source,
    coalesce(m.class_name, 'Other') AS SourceCategory
  FROM (SELECT DISTINCT method_received AS Source FROM enriched_requests) v
  LEFT JOIN class_map m ON m.dimension = 'request_source' AND m.source_value = v.Source
),
calendar AS (
  SELECT CAST(d AS DATE) AS Date FROM range(DATE '2021-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
),
reporting_wide AS (
  SELECT e.service_request_number AS ServiceRequestID,
    CAST(e.created_ts AS DATE) AS CreatedDateOnly,
    g.GeographyKey, t.CategoryKey AS DumpTypeKey, l.CategoryKey AS DumpLocationKey, s.StatusKey, r.IntakeKey,
    1 AS RequestCount, CAST(hour(e.created_ts) AS INTEGER) AS Hour,
    g.ZIPCode, g.CouncilDistrict, g.Region, t.DumpType, t.ViolationType, t.TypeCategory,
    l.LocationType, l.LocationCategory, s.Status, s.StatusCategory, s.IsClosed, r.Source, r.SourceCategory
  FROM enriched_requests e
  LEFT JOIN dim_geography g ON g.ZIPCode IS NOT DISTINCT FROM e.zip
    AND g.CouncilDistrict IS NOT DISTINCT FROM e.council_district AND g.Region IS NOT DISTINCT FROM e.police_precinct
  LEFT JOIN dim_dump_type t ON t.DumpType = e.dump_description
  LEFT JOIN dim_dump_location l ON l.LocationType = e.violation_location
  LEFT JOIN dim_status_class s ON s.Status = e.status
  LEFT JOIN dim_request_source r ON r.Source = e.method_received
)
