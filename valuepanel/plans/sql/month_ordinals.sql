-- Final stage of the build chain: month ordinals.
SELECT month, monthno FROM months
