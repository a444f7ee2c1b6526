-- Final stage of the explorer chain: labelled panel.
SELECT * FROM labelled
