-- Final stage of the explorer chain: leaderboard companies.
SELECT * FROM company_board
