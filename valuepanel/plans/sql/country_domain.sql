-- Final stage of the explorer chain: country domain.
SELECT country, mc, CAST(row_number() OVER (ORDER BY mc DESC NULLS LAST, country) AS INTEGER) AS position
FROM (SELECT country, sum(mcend) AS mc FROM labelled GROUP BY country)
