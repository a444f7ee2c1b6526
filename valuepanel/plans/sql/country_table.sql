-- Final stage of the explorer chain: country leaderboard as a rounded table.
SELECT CAST(row_number() OVER (ORDER BY liva DESC NULLS LAST, name NULLS FIRST) AS INTEGER) AS position,
       name AS country, round(liva, 1) + 0e0 AS liva_b, nco
FROM country_board
