-- Final stage of the build chain: stage inputs.
SELECT * FROM staged
