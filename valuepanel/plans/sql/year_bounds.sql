-- First and last panel year and the default start of the twenty-year window.
SELECT CAST(min(year) AS INTEGER) AS min_year, CAST(max(year) AS INTEGER) AS max_year,
       CAST(max(year) - 19 AS INTEGER) AS default_from
FROM published_panel
