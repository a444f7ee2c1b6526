SELECT coalesce(a.gvkey, b.gvkey) AS gvkey, CASE WHEN b.gvkey IS NULL THEN a.conm ELSE b.conm END AS conm,
       CASE WHEN b.gvkey IS NULL THEN a.loc ELSE b.loc END AS loc, a.liva AS liva, b.liva AS liva_all
FROM (DEFAULT_LIFETIME) a FULL JOIN (WHOLE_LIFETIME) b ON a.gvkey = b.gvkey
