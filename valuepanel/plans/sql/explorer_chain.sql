-- Explorer over a company-year panel with default parameters (last twenty
-- years, all countries and sectors, empty search, 20 rows), for DuckDB.
-- PANEL_SOURCE names the panel relation.
distinct_panel AS (
    SELECT DISTINCT gvkey, year, conm, loc, gsubind, liva, ler, mcbeg, mcend, nmo FROM PANEL_SOURCE
),
one_country AS (
    SELECT loc, max(country) AS country FROM country_codes GROUP BY loc
),
labelled AS (
    SELECT p.*,
           CAST(coalesce(floor(p.gsubind / 10000), 9999) AS INTEGER) AS gics4d,
           CASE WHEN p.gsubind IS NULL THEN 'Not recorded'
                WHEN floor(p.gsubind / 10000) = 2540 THEN 'Media & Entertainment'
                WHEN floor(p.gsubind / 10000) = 4040 THEN 'Real Estate'
                ELSE g.sector END AS sector,
           coalesce(c.country, 'Not recorded') AS country
    FROM distinct_panel p
    LEFT JOIN gics_sectors g ON g.gics4d = floor(p.gsubind / 10000)
    LEFT JOIN one_country c ON c.loc = p.loc
),
sliced AS (
    SELECT * FROM labelled
    WHERE year >= (SELECT max(year) - 19 FROM labelled) AND year <= (SELECT max(year) FROM labelled)
),
totals AS (
    SELECT gvkey, arg_max_null(conm, year) AS conm, sum(liva) AS liva,
           CAST(min(year) AS INTEGER) AS "first", CAST(max(year) AS INTEGER) AS "last",
           arg_max_null(country, year) AS country, arg_max_null(sector, year) AS sector
    FROM sliced GROUP BY gvkey
),
by_country AS (
    SELECT country AS name, sum(liva) AS liva, CAST(count(*) AS BIGINT) AS nco FROM totals GROUP BY country
),
by_sector AS (
    SELECT sector AS name, sum(liva) AS liva, CAST(count(*) AS BIGINT) AS nco FROM totals GROUP BY sector
),
merged AS (
    SELECT name, arg_max_null(conm, gvkey) AS conm, sum(liva) AS liva,
           arg_min_null("first", gvkey) AS "first", arg_max_null("last", gvkey) AS "last",
           arg_max_null(country, gvkey) AS country, arg_max_null(sector, gvkey) AS sector
    FROM (SELECT *, substr(conm, 1, 1) || lower(substr(conm, 2, 29)) AS name FROM totals)
    GROUP BY name
),
merged_ranked AS (
    SELECT *, (SELECT count(*) FROM merged) AS n_rows,
           CASE WHEN liva IS NOT NULL THEN rank() OVER (PARTITION BY liva IS NULL ORDER BY liva DESC) END AS rank_desc,
           CASE WHEN liva IS NOT NULL THEN rank() OVER (PARTITION BY liva IS NULL ORDER BY liva ASC) END AS rank_asc
    FROM merged
),
company_board AS (
    SELECT name, conm, liva, "first", "last", country, sector,
           CASE WHEN n_rows > 20 THEN CASE WHEN rank_desc <= 10 THEN 'Top' ELSE 'Bottom' END END AS tb
    FROM merged_ranked
    WHERE n_rows <= 20 OR rank_desc <= 10 OR rank_asc <= 10
),
country_ranked AS (
    SELECT *, (SELECT count(*) FROM by_country) AS n_rows,
           CASE WHEN liva IS NOT NULL THEN rank() OVER (PARTITION BY liva IS NULL ORDER BY liva DESC) END AS rank_desc,
           CASE WHEN liva IS NOT NULL THEN rank() OVER (PARTITION BY liva IS NULL ORDER BY liva ASC) END AS rank_asc
    FROM by_country
),
country_board AS (
    SELECT name, liva, nco, CASE WHEN n_rows > 20 THEN CASE WHEN rank_desc <= 10 THEN 'Top' ELSE 'Bottom' END END AS tb
    FROM country_ranked WHERE n_rows <= 20 OR rank_desc <= 10 OR rank_asc <= 10
),
sector_ranked AS (
    SELECT *, (SELECT count(*) FROM by_sector) AS n_rows,
           CASE WHEN liva IS NOT NULL THEN rank() OVER (PARTITION BY liva IS NULL ORDER BY liva DESC) END AS rank_desc,
           CASE WHEN liva IS NOT NULL THEN rank() OVER (PARTITION BY liva IS NULL ORDER BY liva ASC) END AS rank_asc
    FROM by_sector
),
sector_board AS (
    SELECT name, liva, nco, CASE WHEN n_rows > 20 THEN CASE WHEN rank_desc <= 10 THEN 'Top' ELSE 'Bottom' END END AS tb
    FROM sector_ranked WHERE n_rows <= 20 OR rank_desc <= 10 OR rank_asc <= 10
)
