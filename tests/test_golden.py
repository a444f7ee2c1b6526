"""Two companies over four months, worked by hand in exact fractions.

Company A (North American feed, USD) pays a dividend in December; company B
(global feed, EUR) splits two-for-one in December.  October only seeds the
first return.
"""

from __future__ import annotations

import datetime as dt

import pytest

from feeds import Feeds, fx_row, global_quote, na_quote
from valuepanel.config import BuildConfig
from valuepanel.operators.panel import company_lifetime

OCT, NOV, DEC, JAN = dt.date(2018, 10, 31), dt.date(2018, 11, 30), dt.date(2018, 12, 31), dt.date(2019, 1, 31)
CFG = BuildConfig(first_year=2018, last_year=2019, base_year=2018, min_cap=0.1,
                  exclude_companies=(), exclude_countries=())


@pytest.fixture(scope="module")
def feeds(spark):
    return Feeds(
        spark,
        na=[na_quote("000001", OCT, 10, trf=1.0), na_quote("000001", NOV, 12, trf=1.0),
            na_quote("000001", DEC, 12, trf=1.1), na_quote("000001", JAN, 15, trf=1.1)],
        glob=[global_quote("000002", OCT, 10, ajex=2, csho=1.5e8, iid="01"),
              global_quote("000002", NOV, 10, ajex=2, csho=1.5e8, iid="01"),
              global_quote("000002", DEC, 4.5, ajex=1, csho=3e8, iid="01"),
              global_quote("000002", JAN, 7.2, ajex=1, csho=3e8, iid="01")],
        na_company=[("000001", "COMPANY A", 45102010, "USA", 0)],
        global_company=[("000002", "Company B", 25401020, "DEU", 0)],
        fx=[fx_row("USD", d, 2.0) for d in (OCT, NOV, DEC, JAN)]
           + [fx_row("EUR", d, 1.0) for d in (OCT, NOV, DEC)] + [fx_row("EUR", JAN, 1.6)],
    )


@pytest.fixture(scope="module")
def build(feeds):
    return feeds.build(CFG)


def test_market_table(build):
    rows = {r.month: r for r in build.market.collect()}
    assert sorted(rows) == [201811, 201812, 201901]
    expect = {
        201811: dict(mkttsr=1 / 20, index=21 / 20, mcindex=1.05, delta=67 / 70),
        201812: dict(mkttsr=-3 / 70, index=201 / 200, mcindex=0.975, delta=1.0),
        201901: dict(mkttsr=1 / 13, index=1407 / 1300, mcindex=None, delta=13 / 14),
    }
    for m, e in expect.items():
        for k, v in e.items():
            got = rows[m][k]
            assert (got is None) if v is None else got == pytest.approx(v, abs=1e-12), (m, k, got, v)


def test_monthly_values(build):
    vals = {(r.gvkey, r.month): r for r in build.values.collect()}
    tsr = {("000001", 201811): 0.2, ("000001", 201812): 0.1, ("000001", 201901): 0.25,
           ("000002", 201811): 0.0, ("000002", 201812): -0.1, ("000002", 201901): 0.0}
    for key, t in tsr.items():
        assert vals[key].tsr == pytest.approx(t, abs=1e-12)
    liva_a = {201811: 201 / 1400, 201812: 6 / 35, 201901: 27 / 140}
    for m, v in liva_a.items():
        assert vals[("000001", m)].liva == pytest.approx(v, abs=1e-12)
        assert vals[("000002", m)].liva == pytest.approx(-v, abs=1e-12)
    assert vals[("000001", 201812)].cf == pytest.approx(0.12, abs=1e-12)
    for key, r in vals.items():
        if key != ("000001", 201812):
            assert r.cf == pytest.approx(0.0, abs=1e-12)


def test_company_year_panel(build):
    rows = {(r.gvkey, r.year): r for r in build.panel.collect()}
    expect = {
        ("000001", 2018): (0.315000, 0.272644, 1.0, 1.2, 2),
        ("000001", 2019): (0.192857, 0.149036, 1.2, 1.5, 1),
        ("000002", 2018): (-0.315000, -0.110348, 3.0, 2.7, 2),
        ("000002", 2019): (-0.192857, -0.074108, 2.7, 2.7, 1),
    }
    assert set(rows) == set(expect)
    for k, (liva, ler, mcbeg, mcend, nmo) in expect.items():
        r = rows[k]
        assert r.liva == pytest.approx(liva, abs=1e-6)
        assert r.ler == pytest.approx(ler, abs=1e-6)
        assert r.mcbeg == pytest.approx(mcbeg, abs=1e-12)
        assert r.mcend == pytest.approx(mcend, abs=1e-12)
        assert r.nmo == nmo
    assert rows[("000002", 2018)].conm == "Company B"
    assert rows[("000001", 2019)].gsubind == 45102010


def test_company_lifetime(build):
    rows = {r.gvkey: r for r in company_lifetime(build.panel).collect()}
    a, b = rows["000001"], rows["000002"]
    assert (a.liva, a.ler, a.er, a.cumliva) == pytest.approx((0.507857, 0.421680, 0.524520, 0.507857), abs=1e-6)
    assert (b.liva, b.ler, b.er) == pytest.approx((-0.507857, -0.184456, -0.168443), abs=1e-6)
    assert b.cumliva == pytest.approx(0.0, abs=1e-12)
    assert (a.rank, b.rank) == (1, 2)
    assert (a.begin, a.end, a.nmo) == (2018, 2019, 3)


def test_zero_sum_holds(feeds):
    panel = feeds.run(CFG)
    assert panel.count() == 4
