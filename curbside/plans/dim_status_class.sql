SELECT * FROM dim_status_class
