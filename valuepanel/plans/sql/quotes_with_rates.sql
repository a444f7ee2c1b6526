-- Final stage of the build chain: quotes with rates.
SELECT * FROM rated
