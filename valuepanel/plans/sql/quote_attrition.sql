,
extracted AS (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT 'na' AS feed, gvkey, datadate, ajexm AS ajex, curcdm AS curcd, prccm AS prcc, trfm AS trf, cshom AS csho FROM na_extract
        UNION ALL
        SELECT 'global', gvkey, datadate, ajexdi, curcdd, prccd, trfd, cshoc FROM global_extract)
),
masters AS (
    SELECT 'na' AS feed, gvkey, loc FROM na_company UNION ALL SELECT 'global', gvkey, loc FROM global_company
),
judged AS (
    SELECT e.*, year(e.datadate) * 100 + month(e.datadate) AS month,
           CASE WHEN m.gvkey IS NULL THEN 'no master'
                WHEN r.curcd IS NULL THEN 'no rate'
                WHEN e.gvkey IN ('123916', '033625', '181283', '313077', '290168', '015520', '034290',
                                 '201355', '170818', '250484', '024584')
                     OR coalesce(m.loc IN ('ZWE', 'BRA', 'VEN', 'ARG'), false) THEN 'excluded'
                WHEN prcc IS NULL OR isnan(prcc) OR ajex IS NULL OR isnan(ajex) OR trf IS NULL OR isnan(trf)
                     OR csho IS NULL OR isnan(csho) OR prcc < 0.01 OR ajex < 0.01 OR trf < 0.01 THEN 'invalid'
                WHEN e.datadate NOT BETWEEN DATE '1998-12-01' AND DATE '2024-12-31' THEN 'outside years'
                WHEN e.gvkey NOT IN (SELECT gvkey FROM screened) THEN 'small company' END AS lost
    FROM extracted e LEFT JOIN masters m ON e.feed = m.feed AND e.gvkey = m.gvkey
                     LEFT JOIN rates r ON e.curcd = r.curcd AND e.datadate = r.datadate
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY feed, gvkey, month, lost ORDER BY id) AS place FROM judged
),
fates AS (
    SELECT n.feed, n.gvkey, CAST(year(n.datadate) AS INTEGER) AS year,
           CASE WHEN n.lost IS NOT NULL THEN n.lost
                WHEN n.place > 1 OR d.feed <> n.feed THEN 'other quote kept'
                WHEN t.gvkey IS NULL THEN 'no return' ELSE 'used' END AS fate
    FROM numbered n LEFT JOIN dedup d ON n.gvkey = d.gvkey AND n.month = d.month
                    LEFT JOIN returns t ON n.gvkey = t.gvkey AND n.month = t.month
)
SELECT feed, year, fate, count(*) AS quotes, count(DISTINCT gvkey) AS companies FROM fates GROUP BY feed, year, fate
