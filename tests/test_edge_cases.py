"""One small input per tricky rule of the build and the explorer."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feeds import PANEL_SCHEMA, Feeds, fx_row, global_quote, month_ends, na_quote
from valuepanel.config import BuildConfig
from valuepanel.functions.columns import normalize_date
from valuepanel.operators import explore as ex
from valuepanel.operators.checks import DataCheckError, check_master_keys, require_empty, require_zero_sum
from valuepanel.operators.fx import attach_fx, usd_cross_rates
from valuepanel.operators.panel import company_lifetime, company_year
from valuepanel.operators.ranking import top_bottom
from valuepanel.operators.securities import exclude_entities, valid_quotes
from valuepanel.sources.text import read_panel

CFG = BuildConfig(first_year=2018, last_year=2019, base_year=2018, min_cap=0.1,
                  exclude_companies=(), exclude_countries=())
MONTHS = month_ends((2018, 11), (2018, 12), (2019, 1), (2019, 2), (2019, 3), (2019, 4))
NOV, DEC, JAN, FEB, MAR, APR = MONTHS


def usd_fx(days=MONTHS, eur_days=MONTHS):
    return [fx_row("USD", d, 2.0) for d in days] + [fx_row("EUR", d, 1.0) for d in eur_days]


def series(gvkey, days, prices, **kw):
    return [na_quote(gvkey, d, p, **kw) for d, p in zip(days, prices)]


def masters(*keys):
    return [(k, f"FIRM {k}", 45102010, "USA", 0) for k in keys]


def test_text_binds_by_name_and_keeps_zeros(spark, out_dir):
    path = os.path.join(out_dir, "panel.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("﻿year,gvkey,conm,loc,gsubind,liva,ler,mcbeg,mcend,nmo\n")
        fh.write("2018,001004,NA,,45102010,0.5,0.1,1.0,1.2,12\n")
    row = read_panel(spark, path).collect()[0]
    assert row.gvkey == "001004" and row.year == 2018
    assert row.conm is None and row.loc is None
    assert row.nmo == 12


def test_both_date_forms_are_the_same_day(spark):
    df = spark.createDataFrame([("20181231",), ("2018-12-31",), ("junk",)], "d string")
    assert [r[0] for r in df.select(normalize_date("d")).collect()] == [dt.date(2018, 12, 31)] * 2 + [None]


def test_missing_country_is_never_excluded(spark):
    df = spark.createDataFrame([("1", None), ("2", "BRA"), ("3", "USA"), (None, "USA")], "gvkey string, loc string")
    kept = exclude_entities(df, ["2", "9"], ["BRA"])
    assert sorted((r.gvkey or "-") for r in kept.collect()) == ["-", "1", "3"]


def test_price_floor_and_missing_values(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (0.009,), (0.01,)], "prcc double")
    df = df.withColumns({"ajex": F.lit(1.0), "trf": F.lit(1.0), "csho": F.lit(0.0)})
    assert [r.prcc for r in valid_quotes(df).collect()] == [0.01]


def test_quote_without_rate_that_day_drops(spark):
    fx = spark.createDataFrame([fx_row("USD", DEC, 2.0), fx_row("EUR", DEC, 1.0)],
                               "fromcurd string, tocurd string, datadate date, exratd double, exrattpd string")
    quotes = spark.createDataFrame([("EUR", DEC), ("EUR", JAN), ("USD", DEC), (None, DEC)],
                                   "curcd string, datadate date")
    got = attach_fx(quotes, usd_cross_rates(fx)).collect()
    assert sorted((r.curcd, r.usdconv) for r in got) == [("EUR", 0.5), ("USD", 1.0)]


def test_day_without_usd_rate_drops_whole_company(spark):
    # Company 2 quotes in EUR; its January rate exists only for EUR, not USD.
    fx = [fx_row("USD", d, 2.0) for d in MONTHS if d != JAN] + [fx_row("EUR", d, 1.0) for d in MONTHS]
    feeds = Feeds(spark, na=series("000001", MONTHS, [10, 11, 12, 13, 14, 15]) +
                  series("000002", MONTHS, [10, 11, 12, 13, 14, 15], cur="EUR"),
                  na_company=masters("000001", "000002"), fx=fx)
    keys = {r.gvkey for r in feeds.build(CFG).panel.collect()}
    assert keys == {"000001"}


def test_peak_cap_threshold_is_inclusive(spark):
    # Cap = price * shares / 1e9: 1e7 shares at 10 USD is exactly 0.1.
    feeds = Feeds(spark, na=series("000001", MONTHS, [10] * 6, csho=1e7) +
                  series("000002", MONTHS, [9.9] * 6, csho=1e7) +
                  series("000003", MONTHS, [10, 11, 12, 13, 14, 15]),
                  na_company=masters("000001", "000002", "000003"), fx=usd_fx())
    keys = {r.gvkey for r in feeds.build(CFG).monthly.collect()}
    assert keys == {"000001", "000003"}


def test_lowest_issue_then_north_american_feed(spark):
    na = [na_quote("000001", d, 10 + i, iid="02") for i, d in enumerate(MONTHS)]
    na += [na_quote("000001", d, 20 + i, iid="01") for i, d in enumerate(MONTHS)]
    glob = [global_quote("000001", d, 30 + i, iid="01", cur="USD") for i, d in enumerate(MONTHS)]
    feeds = Feeds(spark, na=na, glob=glob, na_company=masters("000001"),
                  global_company=[("000001", "FIRM 000001", 45102010, "USA", 0)], fx=usd_fx())
    picked = {(r.iid, r.feed) for r in feeds.build(CFG).monthly.collect()}
    assert picked == {("01", "na")}


def test_zero_shares_give_zero_opening_cap(spark):
    glob = [global_quote("000002", d, 10, csho=(0.0 if d == JAN else 1e8), iid="01", cur="USD") for d in MONTHS]
    feeds = Feeds(spark, na=series("000001", MONTHS, [10, 11, 12, 13, 14, 15]), glob=glob,
                  na_company=masters("000001"), global_company=[("000002", "Zero Co", 45102010, "DEU", 0)],
                  fx=usd_fx())
    b = feeds.build(CFG)
    feb = [r for r in b.values.collect() if r.gvkey == "000002" and r.month == 201902][0]
    assert feb.mcbeg == 0.0 and feb.liva == 0.0
    nmo = {r.year: r.nmo for r in b.panel.collect() if r.gvkey == "000002"}
    assert nmo[2019] == 4


def test_own_gap_loses_two_returns_but_common_gap_is_bridged(spark):
    days_a = [d for d in MONTHS if d != MAR]
    feeds = Feeds(spark, na=series("000001", days_a, [10, 11, 12, 13, 15]) +
                  series("000002", MONTHS, [10, 11, 12, 13, 14, 15]),
                  na_company=masters("000001", "000002"), fx=usd_fx())
    months_a = sorted(r.month for r in feeds.build(CFG).returns.collect() if r.gvkey == "000001")
    assert months_a == [201812, 201901, 201902]

    everyone = Feeds(spark, na=series("000001", days_a, [10, 11, 12, 13, 15]) +
                     series("000002", days_a, [10, 11, 12, 13, 26]),
                     na_company=masters("000001", "000002"), fx=usd_fx())
    r = {(x.gvkey, x.month): x.tsr for x in everyone.build(CFG).returns.collect()}
    assert r[("000001", 201904)] == pytest.approx(15 / 13 - 1)
    assert r[("000002", 201904)] == pytest.approx(1.0)


def test_change_of_issue_loses_the_return(spark):
    na = [na_quote("000001", d, 10 + i, iid=("01" if i < 3 else "02")) for i, d in enumerate(MONTHS)]
    feeds = Feeds(spark, na=na + series("000002", MONTHS, [10, 11, 12, 13, 14, 15]),
                  na_company=masters("000001", "000002"), fx=usd_fx())
    months_a = sorted(r.month for r in feeds.build(CFG).returns.collect() if r.gvkey == "000001")
    assert months_a == [201812, 201901, 201903, 201904]


def test_base_year_outside_data_fails(spark):
    feeds = Feeds(spark, na=series("000001", MONTHS, [10, 11, 12, 13, 14, 15]),
                  na_company=masters("000001"), fx=usd_fx())
    cfg = BuildConfig(first_year=2018, last_year=2019, base_year=2010, exclude_companies=(), exclude_countries=())
    with pytest.raises(Exception, match="no market return"):
        feeds.build(cfg).market.collect()


def test_year_attributes_come_from_last_month_nulls_kept(spark):
    values = spark.createDataFrame(
        [("000001", 201901, 2019, "A", "USA", 45102010, 0.1, 0.1, 1.0, 1.1),
         ("000001", 201902, 2019, "A", "USA", None, 0.2, 0.1, 1.1, 1.3)],
        "gvkey string, month int, year int, conm string, loc string, gsubind int, liva double, ler double, "
        "mcbeg double, mcend double")
    row = company_year(values).collect()[0]
    assert row.gsubind is None and row.mcbeg == 1.0 and row.mcend == 1.3 and row.nmo == 2


def test_single_year_company_has_no_annualised_return(spark):
    panel = spark.createDataFrame([("000001", 2019, "A", "USA", 1, 0.5, 0.2, 1.0, 1.2, 12),
                                   ("000002", 2018, "B", "USA", 1, -0.2, -0.1, 1.0, 0.9, 12),
                                   ("000002", 2019, "B", "USA", 1, -0.3, -0.1, 0.9, 0.8, 12)], PANEL_SCHEMA)
    rows = {r.gvkey: r for r in company_lifetime(panel).collect()}
    assert rows["000001"].er is None
    assert rows["000002"].er == pytest.approx(2.718281828459045 ** -0.2 - 1)


def test_zero_sum_check_fails_on_a_small_error(spark):
    panel = spark.createDataFrame([("1", 2019, 0.5), ("2", 2019, -0.5 + 1e-6)], "gvkey string, year int, liva double")
    with pytest.raises(DataCheckError):
        require_zero_sum(panel)
    ok = spark.createDataFrame([("1", 2019, 0.5), ("2", 2019, -0.5)], "gvkey string, year int, liva double")
    require_zero_sum(ok)


def test_repeated_master_key_fails(spark):
    na = spark.createDataFrame([("1", "A"), ("1", "A"), ("2", "B")], "gvkey string, conm string")
    gl = spark.createDataFrame([("1", "A")], "gvkey string, conm string")
    v = check_master_keys(na, gl)
    assert [(r.feed, r.gvkey, r.n) for r in v.collect()] == [("na", "1", 2)]
    with pytest.raises(DataCheckError):
        require_empty(v, "repeated key")


@pytest.fixture
def lookups(spark):
    sectors = spark.createDataFrame([(2540, "Media"), (4040, "Old property"), (4510, "Software")],
                                    "gics4d int, sector string")
    countries = spark.createDataFrame([("YUG", "Montenegro"), ("YUG", "Yugoslavia"), ("USA", "Usa")],
                                      "loc string, country string")
    return sectors, countries


def test_country_code_with_two_labels_does_not_double(spark, lookups):
    panel = spark.createDataFrame([("000001", 2019, "A", "YUG", 45102010, 1.0, 0.1, 1.0, 1.1, 12)], PANEL_SCHEMA)
    rows = ex.labelled_panel(panel, *lookups).collect()
    assert len(rows) == 1 and rows[0].country == "Yugoslavia"


def test_sector_recodes(spark, lookups):
    codes = [None, 25401020, 40401010, 60201010, 45102010]
    panel = spark.createDataFrame([(f"00000{i}", 2019, "A", "USA", c, 1.0, 0.1, 1.0, 1.1, 12)
                                   for i, c in enumerate(codes)], PANEL_SCHEMA)
    got = {r.gvkey: (r.sector, r.gics4d) for r in ex.labelled_panel(panel, *lookups).collect()}
    assert got == {"000000": ("Not recorded", 9999), "000001": ("Media & Entertainment", 2540),
                   "000002": ("Real Estate", 4040), "000003": (None, 6020), "000004": ("Software", 4510)}


def test_merge_by_display_name(spark):
    totals = spark.createDataFrame([("1", "ACME INC", 1.0, 2010, 2015, "X", "S"),
                                    ("2", "Acme Inc", 2.0, 2001, 2005, "Y", "T"),
                                    ("3", None, 0.5, 2001, 2002, "Y", "T"),
                                    ("4", None, 0.25, 2003, 2004, "Y", "T")],
                                   "gvkey string, conm string, liva double, first int, last int, "
                                   "country string, sector string")
    rows = {r.name: r for r in ex.merge_by_name(totals).collect()}
    acme = rows["Acme inc"]
    assert (acme.liva, acme.first, acme.last, acme.conm, acme.country) == (3.0, 2010, 2005, "Acme Inc", "Y")
    assert rows[None].liva == 0.75
    assert ex.search_names(ex.merge_by_name(totals), "^a.me").count() == 1
    assert ex.search_names(ex.merge_by_name(totals), "").count() == 2


def _values(spark, vals):
    return spark.createDataFrame([(f"n{i}", float(v)) for i, v in enumerate(vals)], "name string, liva double")


def test_top_bottom_ties(spark):
    got = {r.name: r.tb for r in top_bottom(_values(spark, [9, 8, 8, 5, 2, 1]), 4).collect()}
    assert got == {"n0": "Top", "n1": "Top", "n2": "Top", "n4": "Bottom", "n5": "Bottom"}
    five = top_bottom(_values(spark, [3] * 5), 4).collect()
    assert len(five) == 5 and {r.tb for r in five} == {"Top"}
    four = top_bottom(_values(spark, [4, 3, 2, 1]), 4).collect()
    assert len(four) == 4 and {r.tb for r in four} == {None}


def test_rounding_is_display_only(spark):
    ranked = spark.createDataFrame([("a", 1.01, 2000, 2001, "X", "S"), ("b", 1.04, 2000, 2001, "X", "S")],
                                   "name string, liva double, first int, last int, country string, sector string")
    rows = ex.report_table(ranked).orderBy("position").collect()
    assert [(r.name, r.liva_b) for r in rows] == [("b", 1.0), ("a", 1.0)]


def test_split_offset_by_factor_leaves_returns_unchanged(spark):
    prices = [10, 11, 12, 13, 14, 15]
    plain = Feeds(spark, na=series("000001", MONTHS, prices) + series("000002", MONTHS, [20, 21, 19, 22, 23, 24]),
                  na_company=masters("000001", "000002"), fx=usd_fx())
    # A 3-for-1 split in February: later prices are a third, later share counts
    # triple, and the cumulative factor of the earlier rows is 3.
    split = [na_quote("000001", d, p / (3 if d >= FEB else 1), ajex=(1 if d >= FEB else 3),
                      csho=1e8 * (3 if d >= FEB else 1))
             for d, p in zip(MONTHS, prices)]
    with_split = Feeds(spark, na=split + series("000002", MONTHS, [20, 21, 19, 22, 23, 24]),
                       na_company=masters("000001", "000002"), fx=usd_fx())
    a = {(r.gvkey, r.month): r.tsr for r in plain.build(CFG).returns.collect()}
    b = {(r.gvkey, r.month): r.tsr for r in with_split.build(CFG).returns.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert b[k] == pytest.approx(a[k], abs=1e-12)


def test_partitioned_jdbc_read_needs_bounds(spark):
    from valuepanel.sources.jdbc import read_jdbc

    with pytest.raises(ValueError, match="lower_bound"):
        read_jdbc(spark, "jdbc:none://unused", "quotes", partition_column="datadate", num_partitions=4)


def test_search_folds_case_beyond_ascii(spark):
    # Names made up for the test.
    rows = spark.createDataFrame([("Éclair holdings", 1.0), ("Ölwerk ag", 2.0), (None, 3.0), ("Acme inc", 4.0)],
                                 "name string, liva double")
    assert [r.name for r in ex.search_names(rows, "^éclair").collect()] == ["Éclair holdings"]
    assert [r.name for r in ex.search_names(rows, "ÖLW").collect()] == ["Ölwerk ag"]
    assert ex.search_names(rows, "").count() == 4
    assert ex.search_names(rows, ".*").count() == 3


def test_exclusion_lists_as_tables(spark):
    df = spark.createDataFrame([("1", None), ("2", "BRA"), ("3", "USA"), (None, "USA"), ("4", "ARG")],
                               "gvkey string, loc string")
    keys = spark.createDataFrame([("2",), ("9",), (None,)], "k string")
    countries = spark.createDataFrame([("ARG",)], "c string")
    kept = exclude_entities(df, keys, countries)
    assert sorted((r.gvkey or "-", r.loc or "-") for r in kept.collect()) == [("-", "USA"), ("1", "-"), ("3", "USA")]
    assert kept.columns == ["gvkey", "loc"]
