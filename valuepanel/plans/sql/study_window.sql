-- Final stage of the build chain: study window.
SELECT * FROM windowed
