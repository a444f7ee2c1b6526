-- Final stage of the build chain: market table.
SELECT month, mcbeg, usdtsr, mkttsr, lmkttsr, lmktex, "index", mcindex, delta FROM market
