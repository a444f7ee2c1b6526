-- North American extract: primary ordinary issues with positive shares, dates inclusive.
SELECT gvkey, iid, CAST(try_strptime(CAST(datadate AS VARCHAR), '%Y%m%d') AS DATE) AS datadate,
       ajexm, curcdm, prccm, trfm, trt1m, cshom, exchg, fic
FROM na_security
WHERE primiss = 'P' AND tpci = '0' AND cshom > 0
  AND CAST(try_strptime(CAST(datadate AS VARCHAR), '%Y%m%d') AS DATE) BETWEEN DATE '1998-12-01' AND DATE '2025-01-01'
