-- Final stage of the explorer chain: sector domain.
SELECT sector, gics4d,
       CAST(row_number() OVER (ORDER BY gics4d, sector NULLS FIRST) AS INTEGER) AS position
FROM (SELECT sector, arg_max_null(gics4d, struct_pack(gvkey := gvkey, year := year)) AS gics4d FROM labelled GROUP BY sector)
