-- Final stage of the build chain: company month returns.
SELECT gvkey, iid, month, year, conm, loc, gsubind, prc, mcbeg, mcend, tsr, usdtsr FROM returns
