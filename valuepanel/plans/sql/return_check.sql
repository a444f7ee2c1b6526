-- Final stage of the build chain: return check.
SELECT gvkey, iid, month, trt1m / 100.0 AS supplied, local_tsr AS "local", local_tsr - trt1m / 100.0 AS diff
FROM returns WHERE feed = 'na' AND trt1m IS NOT NULL
