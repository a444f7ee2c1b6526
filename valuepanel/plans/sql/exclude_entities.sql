-- Final stage of the build chain: exclude entities.
SELECT * FROM excluded
