SELECT * FROM dim_dump_location
