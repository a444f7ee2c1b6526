-- Published panel for 2009 to 2018, headquarters USA, industry codes from 35200000 below 35210000.
SELECT * FROM published_panel
WHERE year BETWEEN 2009 AND 2018 AND loc = 'USA' AND gsubind >= 35200000 AND gsubind < 35210000
