-- Final stage of the explorer chain: company totals.
SELECT * FROM totals
