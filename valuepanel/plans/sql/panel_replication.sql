-- The built panel next to the distinct rows of the published one.
SELECT coalesce(b.gvkey, p.gvkey) AS gvkey, coalesce(b.year, p.year) AS year,
       CASE WHEN p.gvkey IS NULL THEN 'built' WHEN b.gvkey IS NULL THEN 'published' ELSE 'both' END AS status,
       b.liva AS built_liva, p.liva AS published_liva, b.ler AS built_ler, p.ler AS published_ler,
       b.mcbeg AS built_mcbeg, p.mcbeg AS published_mcbeg, b.mcend AS built_mcend, p.mcend AS published_mcend,
       b.nmo AS built_nmo, p.nmo AS published_nmo, b.liva - p.liva AS liva_diff,
       CASE WHEN b.gvkey IS NOT NULL AND p.gvkey IS NOT NULL
            THEN b.conm IS NOT DISTINCT FROM p.conm AND b.loc IS NOT DISTINCT FROM p.loc
                 AND b.gsubind IS NOT DISTINCT FROM p.gsubind END AS same_labels
FROM panel b FULL JOIN (SELECT DISTINCT * FROM published_panel) p ON b.gvkey = p.gvkey AND b.year = p.year
