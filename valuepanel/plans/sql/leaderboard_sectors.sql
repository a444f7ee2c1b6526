-- Final stage of the explorer chain: leaderboard sectors.
SELECT * FROM sector_board
