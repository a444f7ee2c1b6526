-- Final stage of the build chain: usd quotes.
SELECT * FROM usd_q
