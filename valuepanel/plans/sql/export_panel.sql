-- Every published panel row, repeats included.
SELECT * FROM published_panel
