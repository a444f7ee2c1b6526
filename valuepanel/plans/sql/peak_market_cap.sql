-- Final stage of the build chain: peak market cap.
SELECT gvkey, mc FROM peak
