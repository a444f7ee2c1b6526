-- Final stage of the explorer chain: slice panel.
SELECT * FROM sliced
