-- Final stage of the build chain: build panel.
SELECT gvkey, year, conm, loc, gsubind, liva, ler, mcbeg, mcend, nmo FROM panel
