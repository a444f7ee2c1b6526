-- Final stage of the explorer chain: leaderboard from feeds.
SELECT * FROM company_board
