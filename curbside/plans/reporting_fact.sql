SELECT ServiceRequestID, CreatedDateOnly, GeographyKey, DumpTypeKey, DumpLocationKey, StatusKey, IntakeKey, RequestCount, Hour FROM reporting_wide
