SELECT * FROM (VALUES
  ('Fact_IllegalDumping', (SELECT count(*) FROM reporting_wide)),
  ('Dim_Date', (SELECT count(*) FROM calendar)),
  ('Dim_Geography', (SELECT count(*) FROM dim_geography)),
  ('Dim_DumpType', (SELECT count(*) FROM dim_dump_type)),
  ('Dim_DumpLocation', (SELECT count(*) FROM dim_dump_location)),
  ('Dim_Status', (SELECT count(*) FROM dim_status_class)),
  ('Dim_RequestSource', (SELECT count(*) FROM dim_request_source))
) t(table_name, rows)
