-- Final stage of the build chain: valid quotes.
SELECT * FROM valid
