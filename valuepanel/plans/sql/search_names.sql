-- Final stage of the explorer chain: search names.
SELECT * FROM merged
