-- Display name of every master name: first character kept, characters 2 to 30 lower-cased.
SELECT feed, gvkey, conm, substr(conm, 1, 1) || lower(substr(conm, 2, 29)) AS name
FROM (SELECT 'na' AS feed, gvkey, conm FROM na_company UNION ALL SELECT 'global' AS feed, gvkey, conm FROM global_company)
