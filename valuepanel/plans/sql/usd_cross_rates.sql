-- Local currency units per US dollar for every currency and day.
SELECT f.tocurd AS curcd, f.datadate, f.exratd / NULLIF(u.exratd, 0) AS usdconv
FROM fx_daily f LEFT JOIN (SELECT datadate, exratd FROM fx_daily WHERE tocurd = 'USD') u ON f.datadate = u.datadate
