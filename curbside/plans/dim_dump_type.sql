SELECT * FROM dim_dump_type
