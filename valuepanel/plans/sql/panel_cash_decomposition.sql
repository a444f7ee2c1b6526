-- Final stage of the build chain: value created per company-year, split into cash and price.
SELECT gvkey, year, liva, livac, liva - livac AS livap, mcadj, mcadjend
FROM (SELECT gvkey, year, sum(liva) AS liva, sum(livac) AS livac,
             arg_min_null(mcadj, month) AS mcadj, arg_max_null(mcend * delta, month) AS mcadjend
      FROM vals GROUP BY gvkey, year)
