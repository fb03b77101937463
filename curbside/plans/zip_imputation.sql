SELECT service_request_number, latitude, longitude, zip_before, zip, zip_source FROM enriched_requests
