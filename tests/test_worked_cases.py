"""Checks of the build's reports against a few quotes worked by hand; all companies and prices are made up."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from feeds import COMPANY_SCHEMA, FX_SCHEMA, GLOBAL_SCHEMA, NA_SCHEMA, PANEL_SCHEMA, fx_row, global_quote, na_quote
from valuepanel.config import BuildConfig, ExtractConfig
from valuepanel.plans import jobs

OCT, NOV, DEC = dt.date(2018, 10, 31), dt.date(2018, 11, 30), dt.date(2018, 12, 31)
CFG = BuildConfig(first_year=2018, last_year=2018, base_year=2018, exclude_companies=("000003",), exclude_countries=("ZWE",))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Company 1 gains 20% and then 10%, company 2 nothing; each other company is lost by one rule."""
    folder = tmp_path_factory.mktemp("worked")
    quotes = [na_quote("000001", OCT, 10), na_quote("000001", NOV, 12, trt1m=20.0), na_quote("000001", DEC, 13.2, trt1m=12.0),
              *(na_quote("000002", d, 10, csho=3e8) for d in (OCT, NOV, DEC)),
              *(na_quote("000003", d, 10) for d in (NOV, DEC)),  # a listed company
              na_quote("000004", NOV, 10),  # of a listed country
              na_quote("000005", NOV, None), na_quote("000005", DEC, 10),  # without a price, then without a return
              na_quote("000006", NOV, 10, csho=1e3),  # small
              na_quote("000007", NOV, 10),  # no master
              na_quote("000002", NOV, 9, csho=3e8, iid="02", cur="CAD")]  # no rate
    masters = [("000001", "ONE INC", 45102010, "USA", 0), ("000002", "TWO INC", 25401020, "USA", 0), ("000003", "THREE", 25401020, "USA", 0),
               ("000004", "FOUR", 25401020, "ZWE", 0), ("000005", "FIVE", 25401020, "USA", 0), ("000006", "SIX", 25401020, "USA", 0)]
    tables = {
        "na_security": (quotes, NA_SCHEMA), "na_company": (masters, COMPANY_SCHEMA),
        "global_security": ([global_quote("000009", DEC, 10)], GLOBAL_SCHEMA), "global_company": ([], COMPANY_SCHEMA),
        "fx_daily": ([fx_row("USD", d, 2.0) for d in (OCT, NOV, DEC)] + [fx_row("EUR", DEC, 1.0)], FX_SCHEMA),
        "published_panel": ([("000001", 2017, "ONE INC", "USA", 45102010, 1.0, 0.1, 1.0, 2.0, 12),
                             ("000002", 2018, "TWO INC", "CAN", 25401020, 1.0, 0.1, 1.0, 2.0, 12),
                             ("000003", 2019, "THREE", "USA", 25401020, 1.0, 0.1, 1.0, 2.0, 12)], PANEL_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


FATES = {("na", "used", 4, 2), ("na", "no return", 3, 3), ("na", "excluded", 3, 2), ("na", "invalid", 1, 1), ("na", "small company", 1, 1),
         ("na", "no master", 1, 1), ("na", "no rate", 1, 1), ("global", "no master", 1, 1)}


@pytest.mark.parametrize("as_tables", [False, True])
def test_every_quote_has_one_fate(spark, root, as_tables):
    cfg = CFG
    if as_tables:
        cfg = replace(CFG, exclude_companies=spark.createDataFrame([("000003",), ("000003",), (None,)], "k string"),
                      exclude_countries=spark.createDataFrame([("ZWE",)], "k string"))
    rows = jobs.quote_attrition(spark, root, cfg, ExtractConfig(dt.date(2017, 12, 1), dt.date(2018, 12, 31))).collect()
    assert {(r.feed, r.fate, r.quotes, r.companies) for r in rows} == FATES
    assert {r.year for r in rows} == {2018}


def near(*values):
    return pytest.approx(values, abs=1e-12)


def test_supplied_returns_are_compared_with_recomputed_ones(spark, root):
    """The study window starts in December 2017, so both months have a return; only December's supplied one differs."""
    row = {r.month: r for r in jobs.return_check(spark, root, CFG).collect()}[201812]
    assert (row.gvkey, row.iid) == ("000001", "01")
    assert (row.supplied, row.local, row["diff"]) == near(0.12, 0.10, -0.02)


def test_value_without_payouts_is_all_price_gain(spark, root):
    """The market gains 0.2 / 4 in November and 0.12 / 4.2 in December; a dollar of November is worth 36/35 at the end."""
    rows = {r.gvkey: r for r in jobs.panel_cash_decomposition(spark, root, CFG).collect()}
    value = (0.2 - 0.05) * 36 / 35 + 1.2 * (0.1 - 1 / 35)
    one, two = rows["000001"], rows["000002"]
    assert (one.liva, one.livac, one.livap, one.mcadj, one.mcadjend) == near(value, 0, value, 36 / 35, 1.32)
    assert (two.liva, two.livac, two.livap, two.mcadj, two.mcadjend) == near(-value, 0, -value, 3 * 36 / 35, 3)


def test_leaders_and_years(spark, root):
    assert {(r.gvkey, r["rank"]) for r in jobs.lifetime_leaders(spark, root, CFG).collect()} == {("000001", 1), ("000002", 2)}
    assert [tuple(r) for r in jobs.year_bounds(spark, root).collect()] == [(2017, 2019, 2000)]


def test_rebuilt_and_published_years_are_paired(spark, root):
    rows = {(r.gvkey, r.year): r for r in jobs.panel_replication(spark, root, CFG).collect()}
    assert {k: r.status for k, r in rows.items()} == {("000001", 2017): "published", ("000001", 2018): "built", ("000002", 2018): "both",
                                                      ("000003", 2019): "published"}
    both = rows["000002", 2018]
    assert (both.built_liva, both.published_liva, both.liva_diff) == near(-0.24, 1, -1.24)
    assert both.same_labels is False  # the published row has another country


def test_effect_of_the_excluded_company(spark, root):
    """With company 3 the market of December holds 5.2 and gains 0.12 / 5.2 = 3/130."""
    rows = {r.gvkey: (r.liva, r.liva_all) for r in jobs.exclusion_effect(spark, root, CFG).collect()}
    assert rows["000001"] == near(0.24, 0.15 * 133 / 130 + 1.2 * (0.1 - 3 / 130))
    assert rows["000002"] == near(-0.24, -0.15 * 133 / 130 - 9 / 130)
    assert rows["000003"][0] is None and rows["000003"][1] == pytest.approx(-3 / 130, abs=1e-12)
