-- Final stage of the explorer chain: merge by name.
SELECT * FROM merged
