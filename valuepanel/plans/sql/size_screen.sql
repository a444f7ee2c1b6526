-- Final stage of the build chain: size screen.
SELECT * FROM screened
