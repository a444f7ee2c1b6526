-- Both company masters, tagged by feed.
SELECT 'na' AS feed, gvkey, conm, gsubind, loc, stko FROM na_company
UNION ALL
SELECT 'global' AS feed, gvkey, conm, gsubind, loc, stko FROM global_company
