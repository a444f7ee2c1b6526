-- Final stage of the build chain: company lifetime.
SELECT * FROM lifetime
