"""Small raw input tables built in the tests, with the schemas of the real feeds.

All company names, keys, prices and rates here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

NA_SCHEMA = ("gvkey string, iid string, datadate int, ajexm double, curcdm string, prccm double, trfm double, "
             "trt1m double, cshom double, exchg int, fic string, primiss string, tpci string")
GLOBAL_SCHEMA = ("gvkey string, iid string, datadate date, ajexdi double, curcdd string, prccd double, "
                 "trfd double, cshoc double, exchg int, fic string, tpci string, monthend int, qunit double")
COMPANY_SCHEMA = "gvkey string, conm string, gsubind int, loc string, stko int"
FX_SCHEMA = "fromcurd string, tocurd string, datadate date, exratd double, exrattpd string"
PANEL_SCHEMA = ("gvkey string, year int, conm string, loc string, gsubind int, liva double, ler double, "
                "mcbeg double, mcend double, nmo bigint")


def yyyymmdd(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def na_quote(gvkey, day, prcc, ajex=1.0, trf=1.0, csho=1e8, iid="01", cur="USD", trt1m=None):
    return (gvkey, iid, yyyymmdd(day), float(ajex), cur, None if prcc is None else float(prcc), float(trf),
            trt1m, None if csho is None else float(csho), 11, "USA", "P", "0")


def global_quote(gvkey, day, prcc, ajex=1.0, trf=1.0, csho=1e8, iid="01W", cur="EUR"):
    return (gvkey, iid, day, float(ajex), cur, None if prcc is None else float(prcc), float(trf),
            None if csho is None else float(csho), 150, "DEU", "0", 1, 1.0)


def fx_row(cur, day, rate):
    return ("GBP", cur, day, None if rate is None else float(rate), None)


class Feeds:
    """Raw tables for one build, as DataFrames."""

    def __init__(self, spark, na=(), glob=(), na_company=(), global_company=(), fx=()):
        self.na_security = spark.createDataFrame(list(na), NA_SCHEMA)
        self.global_security = spark.createDataFrame(list(glob), GLOBAL_SCHEMA)
        self.na_company = spark.createDataFrame(list(na_company), COMPANY_SCHEMA)
        self.global_company = spark.createDataFrame(list(global_company), COMPANY_SCHEMA)
        self.fx_daily = spark.createDataFrame(list(fx), FX_SCHEMA)

    def inputs(self):
        from valuepanel.plans.stage import extract_inputs

        return extract_inputs(self.na_security, self.global_security, self.na_company, self.global_company,
                              self.fx_daily)

    def build(self, cfg):
        from valuepanel.plans.build import build_tables

        return build_tables(self.inputs(), cfg)

    def run(self, cfg):
        from valuepanel.plans.build import run_build

        return run_build(self.inputs(), cfg)


def month_ends(*pairs):
    out = []
    for y, m in pairs:
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
    return out
