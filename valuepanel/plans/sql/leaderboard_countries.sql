-- Final stage of the explorer chain: leaderboard countries.
SELECT * FROM country_board
