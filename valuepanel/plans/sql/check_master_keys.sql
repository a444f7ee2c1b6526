-- Keys repeated within one company master.
SELECT 'na' AS feed, gvkey, CAST(count(*) AS BIGINT) AS n FROM na_company GROUP BY gvkey HAVING count(*) > 1
UNION ALL
SELECT 'global' AS feed, gvkey, CAST(count(*) AS BIGINT) AS n FROM global_company GROUP BY gvkey HAVING count(*) > 1
