-- Final stage of the build chain: one issue per month.
SELECT * FROM dedup
