SELECT * FROM dim_request_source
