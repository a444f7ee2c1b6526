-- Final stage of the build chain: zero sum check.
SELECT year, sum(liva) AS residual,
       coalesce(abs(sum(liva)) <= 1e-10 + 1e-12 * sum(abs(liva)), false) AS ok
FROM panel GROUP BY year
