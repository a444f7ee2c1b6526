-- Panel build with default parameters, stage by stage, for DuckDB over the
-- raw input tables.  Each query's own file selects from one of these stages.
WITH
na_extract AS (
    SELECT gvkey, iid, CAST(try_strptime(CAST(datadate AS VARCHAR), '%Y%m%d') AS DATE) AS datadate,
           ajexm, curcdm, prccm, trfm, trt1m, cshom, exchg, fic
    FROM na_security
    WHERE primiss = 'P' AND tpci = '0' AND cshom > 0
      AND CAST(try_strptime(CAST(datadate AS VARCHAR), '%Y%m%d') AS DATE) BETWEEN DATE '1998-12-01' AND DATE '2025-01-01'
),
global_extract AS (
    SELECT gvkey, iid, datadate, ajexdi, curcdd, prccd, trfd, cshoc, exchg, fic
    FROM global_security
    WHERE monthend = 1 AND tpci = '0' AND qunit = 1
      AND datadate BETWEEN DATE '1998-12-01' AND DATE '2025-01-01'
),
staged AS (
    SELECT 'na' AS feed, x.gvkey, x.iid, x.datadate, x.ajexm AS ajex, x.curcdm AS curcd, x.prccm AS prcc,
           x.trfm AS trf, x.trt1m, x.cshom AS csho, x.exchg, x.fic, c.conm, c.gsubind, c.loc, c.stko
    FROM na_extract x JOIN na_company c ON x.gvkey = c.gvkey
    UNION ALL
    SELECT 'global' AS feed, x.gvkey, x.iid, x.datadate, x.ajexdi AS ajex, x.curcdd AS curcd, x.prccd AS prcc,
           x.trfd AS trf, CAST(NULL AS DOUBLE) AS trt1m, x.cshoc AS csho, x.exchg, x.fic, c.conm, c.gsubind, c.loc, c.stko
    FROM global_extract x JOIN global_company c ON x.gvkey = c.gvkey
),
usd_rows AS (
    SELECT datadate, exratd AS usd FROM fx_daily WHERE tocurd = 'USD'
),
rates AS (
    SELECT f.tocurd AS curcd, f.datadate, f.exratd / NULLIF(u.usd, 0) AS usdconv
    FROM fx_daily f LEFT JOIN usd_rows u ON f.datadate = u.datadate
),
rated AS (
    SELECT s.*, r.usdconv
    FROM staged s JOIN rates r ON s.curcd = r.curcd AND s.datadate = r.datadate
),
excluded AS (
    SELECT * FROM rated
    WHERE NOT coalesce(gvkey IN ('123916', '033625', '181283', '313077', '290168', '015520', '034290',
                                 '201355', '170818', '250484', '024584'), false)
      AND NOT coalesce(loc IN ('ZWE', 'BRA', 'VEN', 'ARG'), false)
),
valid AS (
    SELECT * FROM rated
    WHERE prcc IS NOT NULL AND NOT isnan(prcc) AND ajex IS NOT NULL AND NOT isnan(ajex)
      AND trf IS NOT NULL AND NOT isnan(trf) AND csho IS NOT NULL AND NOT isnan(csho)
      AND prcc >= 0.01 AND ajex >= 0.01 AND trf >= 0.01
),
windowed AS (
    SELECT * FROM rated WHERE datadate BETWEEN DATE '1998-12-01' AND DATE '2024-12-31'
),
cleaned AS (
    SELECT * FROM excluded
    WHERE prcc IS NOT NULL AND NOT isnan(prcc) AND ajex IS NOT NULL AND NOT isnan(ajex)
      AND trf IS NOT NULL AND NOT isnan(trf) AND csho IS NOT NULL AND NOT isnan(csho)
      AND prcc >= 0.01 AND ajex >= 0.01 AND trf >= 0.01
      AND datadate BETWEEN DATE '1998-12-01' AND DATE '2024-12-31'
),
usd_q AS (
    SELECT *, prcc / NULLIF(usdconv, 0) AS prc,
           prcc / NULLIF(usdconv, 0) * csho / 1e9 AS mcend,
           CAST(year(datadate) * 100 + month(datadate) AS INTEGER) AS month,
           CAST(year(datadate) AS INTEGER) AS year
    FROM cleaned
),
peak AS (
    SELECT gvkey, CASE WHEN count(mcend) = count(*) THEN max(mcend) END AS mc FROM usd_q GROUP BY gvkey
),
screened AS (
    SELECT * FROM usd_q WHERE gvkey IN (SELECT gvkey FROM peak WHERE mc >= 0.1)
),
dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY gvkey, month
            ORDER BY iid, CASE WHEN feed = 'na' THEN 0 ELSE 1 END, datadate, prcc, ajex, trf, csho,
                     feed NULLS FIRST, curcd NULLS FIRST, trt1m NULLS FIRST, exchg NULLS FIRST, fic NULLS FIRST,
                     conm NULLS FIRST, gsubind NULLS FIRST, loc NULLS FIRST, stko NULLS FIRST,
                     usdconv NULLS FIRST) AS rn
        FROM screened)
    WHERE rn = 1
),
months AS (
    SELECT month, CAST(row_number() OVER (ORDER BY month) - 1 AS INTEGER) AS monthno
    FROM (SELECT DISTINCT month FROM dedup)
),
lagged AS (
    SELECT d.*, m.monthno,
           lag(m.monthno) OVER w AS prev_no,
           lag(d.mcend) OVER w AS mcbeg,
           d.prc * d.trf / d.ajex AS v,
           lag(d.prc * d.trf / d.ajex) OVER w AS prev_v,
           d.prcc * d.trf / d.ajex AS wl,
           lag(d.prcc * d.trf / d.ajex) OVER w AS prev_wl
    FROM dedup d JOIN months m ON d.month = m.month
    WINDOW w AS (PARTITION BY d.gvkey, d.iid ORDER BY d.month)
),
returns AS (
    SELECT *, tsr * mcbeg AS usdtsr FROM (
        SELECT *, v / NULLIF(prev_v, 0) - 1 AS tsr, wl / NULLIF(prev_wl, 0) - 1 AS local_tsr FROM lagged)
    WHERE monthno = prev_no + 1 AND tsr IS NOT NULL AND mcbeg IS NOT NULL
),
mkt_sums AS (
    SELECT month, sum(mcbeg) AS mcbeg, sum(usdtsr) AS usdtsr, sum(usdtsr) / NULLIF(sum(mcbeg), 0) AS mkttsr
    FROM returns GROUP BY month
),
mkt_run AS (
    SELECT *,
           sum(lmkttsr) OVER run AS lmktex,
           lead(mcbeg) OVER (ORDER BY month)
             / NULLIF(first_value(mcbeg) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS mcindex
    FROM (SELECT *, ln(1 + mkttsr) AS lmkttsr FROM mkt_sums)
    WINDOW run AS (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
market AS (
    SELECT month, mcbeg, usdtsr, mkttsr, lmkttsr, lmktex, exp(lmktex) AS "index", mcindex,
           (SELECT exp(lmktex) FROM mkt_run WHERE month = 201812) / NULLIF(exp(lmktex), 0) AS delta
    FROM mkt_run
),
vals AS (
    SELECT r.gvkey, r.iid, r.month, r.year, r.conm, r.loc, r.gsubind, r.prc, r.mcbeg, r.mcend, r.tsr, r.usdtsr,
           m.mkttsr, m.delta,
           ln(1 + r.tsr) - ln(1 + m.mkttsr) AS ler,
           (r.tsr - m.mkttsr) * r.mcbeg * m.delta AS liva,
           (1 + r.tsr) * r.mcbeg - r.mcend AS cf,
           ((1 + r.tsr) * r.mcbeg - r.mcend) * m.delta AS livac,
           r.mcbeg * m.delta AS mcadj
    FROM returns r JOIN market m ON r.month = m.month
    WHERE m.mkttsr IS NOT NULL AND m.delta IS NOT NULL
),
panel AS (
    SELECT gvkey, year,
           arg_max_null(conm, month) AS conm, arg_max_null(loc, month) AS loc,
           arg_max_null(gsubind, month) AS gsubind,
           CASE WHEN count(liva) = count(*) THEN sum(liva) END AS liva,
           CASE WHEN count(ler) = count(*) THEN sum(ler) END AS ler,
           arg_min_null(mcbeg, month) AS mcbeg, arg_max_null(mcend, month) AS mcend,
           CAST(count(*) AS BIGINT) AS nmo
    FROM vals GROUP BY gvkey, year
),
lifetime_sums AS (
    SELECT gvkey,
           arg_max_null(conm, year) AS conm, arg_max_null(loc, year) AS loc, arg_max_null(gsubind, year) AS gsubind,
           sum(liva) AS liva, sum(ler) AS ler,
           arg_min_null(mcbeg, year) AS mcbeg, arg_max_null(mcend, year) AS mcend,
           min(year) AS "begin", max(year) AS "end", CAST(sum(nmo) AS BIGINT) AS nmo
    FROM panel GROUP BY gvkey
),
lifetime AS (
    SELECT gvkey, conm, loc, gsubind, liva, ler, mcbeg, mcend, "begin", "end", nmo,
           exp(ler / NULLIF("end" - "begin", 0)) - 1 AS er,
           sum(liva) OVER (ORDER BY liva DESC, gvkey ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumliva,
           CAST(row_number() OVER (ORDER BY liva DESC, gvkey) AS INTEGER) AS rank
    FROM lifetime_sums
)
