-- Global extract: month-end ordinary unit-quoted rows, dates inclusive.
SELECT gvkey, iid, datadate, ajexdi, curcdd, prccd, trfd, cshoc, exchg, fic
FROM global_security
WHERE monthend = 1 AND tpci = '0' AND qunit = 1 AND datadate BETWEEN DATE '1998-12-01' AND DATE '2025-01-01'
