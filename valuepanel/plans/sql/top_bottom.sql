-- Final stage of the explorer chain: top bottom.
SELECT * FROM company_board
