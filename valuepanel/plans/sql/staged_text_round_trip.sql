-- The staged quotes, unchanged but for the text that marks a missing value.
SELECT feed, gvkey, NULLIF(iid, 'NA') AS iid, datadate, ajex, NULLIF(curcd, 'NA') AS curcd, prcc, trf, trt1m, csho, exchg,
       NULLIF(fic, 'NA') AS fic, NULLIF(conm, 'NA') AS conm, gsubind, NULLIF(loc, 'NA') AS loc, stko
FROM staged
