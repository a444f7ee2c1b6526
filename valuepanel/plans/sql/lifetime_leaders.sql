-- Final stage of the build chain: lifetime leaders.
SELECT gvkey, conm, loc, liva, er, rank, CASE WHEN rank <= 10 THEN 'Top' ELSE 'Bottom' END AS side
FROM lifetime WHERE rank <= 10 OR rank > (SELECT count(*) FROM lifetime) - 10
