-- Final stage of the explorer chain: chart series.
SELECT CAST(row_number() OVER (ORDER BY CASE tb WHEN 'Top' THEN 0 WHEN 'Bottom' THEN 1 ELSE 2 END,
       liva DESC NULLS LAST, name NULLS FIRST) AS INTEGER) AS position, tb, name, liva
FROM company_board
