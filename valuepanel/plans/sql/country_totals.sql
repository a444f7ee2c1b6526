-- Final stage of the explorer chain: country totals.
SELECT * FROM by_country
