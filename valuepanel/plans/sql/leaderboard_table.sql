-- Final stage of the explorer chain: leaderboard table.
SELECT CAST(row_number() OVER (ORDER BY liva DESC NULLS LAST, name NULLS FIRST) AS INTEGER) AS position,
       name, round(liva, 1) + 0e0 AS liva_b, country, sector, "first" AS from_year, "last" AS to_year
FROM company_board
