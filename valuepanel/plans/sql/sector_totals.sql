-- Final stage of the explorer chain: sector totals.
SELECT * FROM by_sector
