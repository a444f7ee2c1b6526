-- Final stage of the build chain: company month values.
SELECT * FROM vals
