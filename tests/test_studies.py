"""Studies of the panel against the plain build, and against searches of all cases."""

from __future__ import annotations

import datetime as dt
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from feeds import COMPANY_SCHEMA, Feeds, fx_row, month_ends, na_quote
from valuepanel.config import BuildConfig, ExplorerConfig, ExtractConfig
from valuepanel.operators.names import companies, duplicate_companies
from valuepanel.operators.peaks import rates_held
from valuepanel.operators.periods import best_holding_period, label_spans
from valuepanel.operators.stability import drawn_months
from valuepanel.operators.updates import apply_updates, latest_updates
from valuepanel.plans import jobs, studies
from valuepanel.plans.build import BuildTables, build_tables
from valuepanel.plans.update import update_build
from valuepanel.sources.tables import Tables

CFG = BuildConfig()


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def build(spark, root):
    return studies._build(spark, root, CFG)


def by_key(rows, *keys):
    out = {tuple(r[k] for k in keys): r.asDict() for r in rows}
    assert len(out) == len(rows)
    return out


def assert_close(found, wanted, columns, at=1e-9):
    assert found.keys() == wanted.keys()
    for key, row in found.items():
        for c in columns:
            a, b = row[c], wanted[key][c]
            assert a == b or (isinstance(a, float) and a == pytest.approx(b, abs=at, rel=at)), (key, c, a, b)


# ---------------------------------------------------------------- home markets

def test_each_home_market_equals_a_build_of_its_quotes_alone(spark, root, build):
    found = studies.home_market_panel(spark, root).collect()
    masters = build.inputs.masters
    countries = {r[0] for r in masters.select("loc").distinct().collect()} - {None} - set(CFG.exclude_countries)
    assert {r.loc for r in found} <= countries
    some = sorted({r.loc for r in found}, key=lambda c: -sum(r.loc == c for r in found))[:3] + sorted(countries - {r.loc for r in found})[:1]
    for country in some:
        alone = build_tables(replace(build.inputs, masters=masters.where(F.col("loc") == country)), CFG)
        try:
            wanted = alone.panel.collect()
        except ValueError:  # no market return in the base month
            wanted = []
        own = by_key([r for r in found if r.loc == country], "gvkey", "year")
        assert_close(own, by_key(wanted, "gvkey", "year"), ("conm", "gsubind", "liva", "ler", "mcbeg", "mcend", "nmo"))


def test_home_markets_by_hand(spark):
    """Two countries: one company alone makes no value; a month without caps is skipped by its market's index."""
    days = month_ends((2018, 10), (2018, 11), (2018, 12), (2019, 1))
    prices = {"000001": (10, 12, 12, 15), "000002": (10, 10, 11, 11), "000003": (5, 6, 7, 8)}
    shares = {"000003": (0.0001, 0.0001, 1e8, 1e8)}  # next to no cap in the first months
    feeds = Feeds(spark, na=[na_quote(k, d, p, csho=shares.get(k, [1e8] * 4)[i]) for k, ps in prices.items() for i, (d, p) in enumerate(zip(days, ps))],
                  na_company=[("000001", "A", 1, "USA", 0), ("000002", "B", 1, "USA", 0), ("000003", "C", 1, "CAN", 0)],
                  fx=[fx_row("USD", d, 1.0) for d in days])
    panel = by_key(BuildTables(feeds.inputs(), BuildConfig(2018, 2019, exclude_companies=(), exclude_countries=()), ("loc",)).panel.collect(), "loc", "gvkey", "year")
    # United States: returns 20% and 0% on equal caps in November (market 10%); then 0% and 10% on caps of 1.2 and 1.0
    market = 0.1 / 2.2
    november = (0.2 - 0.1) * 1.0 * (1 + market)
    assert panel["USA", "000001", 2018]["liva"] == pytest.approx(november + (0 - market) * 1.2)
    assert panel["USA", "000002", 2018]["liva"] == pytest.approx(-november + (0.1 - market) * 1.0)
    assert panel["CAN", "000003", 2018]["liva"] == panel["CAN", "000003", 2019]["liva"] == 0


def test_market_index_skips_a_month_without_caps(spark):
    from valuepanel.operators.market import market_table

    returns = spark.createDataFrame([(201811, 1.0, 0.1), (201812, 2.0, 0.2), (201901, 0.0, 0.0), (201902, 1.0, 0.5)], "month int, mcbeg double, usdtsr double")
    rows = {r.month: r for r in market_table(returns, 2018).collect()}
    assert rows[201901].mkttsr is None and rows[201901]["index"] == pytest.approx(1.1 * 1.1)
    assert rows[201902]["index"] == pytest.approx(1.1 * 1.1 * 1.5) and rows[201902].delta == pytest.approx(1 / 1.5)
    with pytest.raises(ValueError):
        market_table(returns.where("month <> 201812"), 2018)


# ---------------------------------------------------------------- minimum sizes

def test_each_minimum_size_equals_its_own_build(spark, root, build):
    found = studies.cap_threshold_effect(spark, root).collect()
    for minimum in (0.0, 0.1, 5.0):
        life = jobs.lifetime_table(build_tables(build.inputs, replace(CFG, min_cap=minimum)).panel).collect()
        own = by_key([r for r in found if r.min_cap == minimum], "gvkey")
        assert own
        assert_close(own, by_key(life, "gvkey"), ("conm", "loc", "liva", "ler", "nmo"))


def test_months_of_small_companies_only_are_bridged_for_large_ones(spark):
    """The large company has no quote in December, when only the small one has: its return across December holds only without the small one."""
    from valuepanel.operators.thresholds import returns_by_minimum

    rows = [("1", "01", m, 9.0) for m in (201810, 201811, 201901)] + [("2", "01", m, 0.2) for m in (201810, 201811, 201812, 201901)]
    monthly = spark.createDataFrame(rows, "gvkey string, iid string, month int, peak double").selectExpr(
        "*", "cast(month / 100 as int) year", "'x' conm", "'USA' loc", "1 gsubind", "cast(month % 100 as double) prc", "1D trf", "1D ajex", "1D prcc", "peak mcend")
    found = {(r.gvkey, r.month): (r._from, r._to) for r in returns_by_minimum(monthly, [0.1, 1.0, 5.0]).collect()}
    assert found == {("1", 201811): (1, 3), ("1", 201901): (2, 3), ("2", 201811): (1, 1), ("2", 201812): (1, 1), ("2", 201901): (1, 1)}


# ---------------------------------------------------------------- updates

def test_updated_panel_equals_a_full_rebuild(spark, root, build):
    updated = update_build(build, Tables(spark, root).quote_updates)
    whole = by_key(BuildTables(updated.inputs, CFG).panel.collect(), "gvkey", "year")
    assert_close(by_key(updated.panel.collect(), "gvkey", "year"), whole, ("conm", "loc", "gsubind", "liva", "ler", "mcbeg", "mcend", "nmo"))
    changes = studies.updated_panel(spark, root).collect()
    assert_close(by_key([r for r in changes if r.status != "gone"], "gvkey", "year"), whole, ("conm", "liva", "ler", "nmo"))
    old = by_key(build.panel.collect(), "gvkey", "year")
    assert {(r.gvkey, r.year): r.old_nmo for r in changes if r.status != "new"} == {k: r["nmo"] for k, r in old.items()}


def test_an_update_that_adds_a_month_changes_every_company(spark):
    """January is new for both companies' market, so the other company's return from December to February ends."""
    days = month_ends((2018, 11), (2018, 12), (2019, 2))
    feeds = Feeds(spark, na=[na_quote(k, d, p) for k in ("000001", "000002") for d, p in zip(days, (10, 11, 12))],
                  na_company=[("000001", "A", 1, "USA", 0), ("000002", "B", 1, "USA", 0)],
                  fx=[fx_row("USD", d, 1.0) for d in [*days, dt.date(2019, 1, 31)]])
    stored = feeds.build(BuildConfig(2018, 2019, exclude_companies=()))
    late = spark.createDataFrame([(1, days[0], "put", "na", "000001", "01", dt.date(2019, 1, 31), 1.0, 11.5, 1.0, 1e8, "USD")], UPDATES)
    assert sorted((r.gvkey, r.month) for r in update_build(stored, late).returns.collect()) == [
        ("000001", 201812), ("000001", 201901), ("000001", 201902), ("000002", 201812)]


UPDATES = ("update_id long, delivered date, action string, feed string, gvkey string, iid string, datadate date, ajex double, "
           "prcc double, trf double, csho double, curcd string")


def test_only_the_latest_update_of_a_quote_counts(spark):
    day, one, two = dt.date(2019, 1, 31), dt.date(2025, 3, 1), dt.date(2025, 3, 8)
    quotes = spark.createDataFrame([("na", k, "01", day, 1.0, "USD", 5.0, 1.0, 9.0) for k in "aabcde"],
                                   "feed string, gvkey string, iid string, datadate date, ajex double, curcd string, prcc double, trf double, csho double")

    def row(i, when, action, key, prcc=7.0, csho=9.0, feed="na", at=day):
        return (i, when, action, feed, key, "01", at, 1.0, prcc, 1.0, csho, "USD")

    updates = spark.createDataFrame([
        row(1, two, "put", "a"), row(9, one, "withdraw", "a"),  # the later delivery wins, and both old rows go
        row(2, one, "put", "b"), row(3, one, "withdraw", "b"),  # in one delivery the higher number wins
        row(4, one, "put", "c", csho=0.0),  # breaks a rule: the old row goes, none comes
        row(5, one, "put", "d", prcc=None),  # a missing value counts as one
        row(6, one, "change", "e"), row(7, one, "withdraw", "e", feed="other"),  # unknown: ignored
        row(8, one, "put", "f"), row(10, one, "put", "g", at=dt.date(2025, 2, 1)), row(11, one, "put", "h", csho=None, feed="global"),
    ], UPDATES)
    latest = latest_updates(updates)
    once = apply_updates(quotes, latest)
    assert sorted((r.gvkey, r.prcc or 0) for r in once.collect()) == [("a", 7.0), ("d", 0), ("e", 5.0), ("f", 7.0), ("h", 7.0)]
    assert sorted(map(str, apply_updates(once, latest).collect())) == sorted(map(str, once.collect()))


# ---------------------------------------------------------------- suspect quotes

def jumping(values: list[float]) -> set[int]:
    found = set()
    for a in range(1, len(values)):
        for b in range(a, min(a + 3, len(values) - 1)):
            run, ends = values[a:b + 1], (values[a - 1], values[b + 1])
            if min(run) >= 3 * max(ends) or 3 * max(run) <= min(ends):
                found |= set(range(a, b + 1))
    return found


def test_suspect_quotes_equal_a_search_of_all_runs(spark):
    """Made-up issues with planted faults, real jumps that stay, and an ordinary split."""
    from valuepanel.operators.suspects import suspect_quotes

    rng, rows, wanted = random.Random(4), [], {}
    for issue in range(60):
        prices = np.exp(np.cumsum([rng.gauss(0, 0.1) for _ in range(30)])) * 10
        factors = np.ones(30)
        factors[:15] = 2.0  # a split: price and factor halve together
        prices[:15] *= 2
        for _ in range(3):
            a = rng.randrange(30)
            which = prices if rng.random() < 0.5 else factors
            which[a:a + rng.randrange(1, 5)] *= rng.choice([10, 0.1, 4, 0.2])
        if issue % 7 == 0:
            prices[20:] *= 8  # a gain that stays
        v = prices / factors
        for i in jumping(v.tolist()):
            cause = "split factor" if i in jumping(factors.tolist()) else "price" if i in jumping(prices.tolist()) else "other"
            wanted[str(issue), i] = cause
        rows += [("na", str(issue), "01", dt.date(2000 + i // 12, i % 12 + 1, 28), float(p), float(f), 1.0, 1.0, 1.0, "x") for i, (p, f) in enumerate(zip(prices, factors))]
    quotes = spark.createDataFrame(rows, "feed string, gvkey string, iid string, datadate date, prcc double, ajex double, trf double, csho double, usdconv double, conm string")
    found = {(r.gvkey, (r.datadate.year - 2000) * 12 + r.datadate.month - 1): r.cause for r in suspect_quotes(quotes).collect()}
    assert found == wanted and len(set(wanted.values())) > 1


# ---------------------------------------------------------------- stretches of time

def test_best_and_worst_holding_periods_equal_a_search_of_all(spark):
    rng = random.Random(1)
    rows = [(str(k), 200001 + i, f"n{i}", rng.choice([-1.0, 1.0]) * rng.random() - (k == 3)) for k in range(8) for i in range(rng.randrange(1, 12))]
    found = best_holding_period(spark.createDataFrame(rows, "gvkey string, month int, conm string, liva double")).collect()
    assert len(found) == 8
    for r in found:
        own = [x for x in rows if x[0] == r.gvkey]
        spans = {(a[1], b[1]): sum(x[3] for x in own if a[1] <= x[1] <= b[1]) for a in own for b in own if a[1] <= b[1]}
        assert r.best_value == pytest.approx(max(spans.values())) == pytest.approx(spans[r.best_from, r.best_to])
        assert r.worst_value == pytest.approx(min(spans.values())) == pytest.approx(spans[r.worst_from, r.worst_to])
        assert r.conm == own[-1][2]


def test_label_spans_end_at_gaps_and_changes(spark):
    rows = [("a", 2000, "x", "U", None, 1.0), ("a", 2001, "x", "U", None, 2.0), ("a", 2003, "x", "U", None, 4.0), ("a", 2004, "X", "U", None, 8.0), ("a", 2005, "x", "U", None, 16.0)]
    found = label_spans(spark.createDataFrame(rows, "gvkey string, year int, conm string, country string, sector string, liva double"))
    assert sorted((r.from_year, r.to_year, r.conm, r.liva) for r in found.collect()) == [(2000, 2001, "x", 3.0), (2003, 2003, "x", 4.0), (2004, 2004, "X", 8.0), (2005, 2005, "x", 16.0)]


def test_spans_cover_each_company_year_once(spark, root):
    assert studies.label_spans(spark, root).agg(F.sum(F.col("to_year") - F.col("from_year") + 1)).first()[0] == jobs.labelled_panel(spark, root).count()


def test_leaderboards_of_all_ranges_equal_single_ones(spark, root):
    found = studies.leaderboard_all_ranges(spark, root, nco=6).collect()
    years = sorted({r.from_year for r in found})
    for a, b in ((years[-20], years[-1]), (years[3], years[3]), (years[0], years[9])):
        one = jobs.leaderboard_companies(spark, root, ExplorerConfig(first_year=a, last_year=b, nco=6)).collect()
        own = by_key([r for r in found if (r.from_year, r.to_year) == (a, b)], "name")
        assert_close(own, by_key(one, "name"), ("conm", "liva", "first", "last", "country", "sector", "tb"))


# ---------------------------------------------------------------- names, ranks, peaks

def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("similarity", [0.9, 0.85])
def test_duplicate_companies_equal_a_comparison_of_all_pairs(spark, similarity):
    rng = random.Random(8)
    words = ["GLOBAL", "Holdings", "aaa", "Zürich", "energy", "of", "Northern", "Inc", "&", "Steel"]
    names = [" ".join(rng.choices(words, k=rng.randrange(1, 6))) for _ in range(150)]
    for name in list(names[:120]):
        text = list(name)
        for _ in range(rng.randrange(0, 4)):
            at = rng.randrange(len(text))
            text[at:at + rng.randrange(2)] = rng.choice(["x", "é", "", " "])
        names.append("".join(text))
    rows = [(f"{i:04}", n, 1, rng.choice(["USA", "CAN", None]), 0) for i, n in enumerate([*names, "  ", "x", "X "])]
    na, other = (spark.createDataFrame(x, COMPANY_SCHEMA) for x in (rows[:200], [("0000", "another name of one key", 1, "USA", 0), *rows[200:]]))
    plain = {r.gvkey: (r.name, r["loc"]) for r in companies(na, other).collect()}
    assert all(plain[k][0] == " ".join(n.lower().split()) for k, n, *_ in rows if n.strip())
    wanted = {}
    for a, (name, loc) in plain.items():
        near = [(edits(name, n) / max(len(name), len(n)), b) for b, (n, _) in plain.items() if b != a]
        part, b = min(near)
        if part <= 1 - similarity + 1e-9:
            wanted[a] = (b, pytest.approx(1 - part), loc is not None and loc == plain[b][1])
    assert {r.gvkey: (r.other_gvkey, r.similarity, r.same_loc) for r in duplicate_companies(na, other, similarity).collect()} == wanted


def test_rank_stability_equals_redraws_of_the_whole_table(spark, root, build):
    found = studies.rank_stability(spark, root, k=3, redraws=400, seed=7).collect()
    values = build.values.select("gvkey", "month", "liva").toPandas().pivot(index="gvkey", columns="month", values="liva").fillna(0).sort_index()
    sums = (values.to_numpy() @ drawn_months(values.shape[1], 400, 7)).round(10)
    place = np.argsort(np.argsort(-sums, axis=0, kind="stable"), axis=0)
    for r in found:
        at = values.index.get_loc(r.gvkey)
        assert r.p_gain == pytest.approx((sums[at] > 1e-9).mean(), abs=0.01) and r.p_top == pytest.approx((place[at] < 3).mean(), abs=0.01)
    assert sum(r.p_top for r in found) == pytest.approx(3) == pytest.approx(sum(r.p_bottom for r in found))


def test_rates_are_held_for_some_days(spark):
    day = dt.date(2020, 1, 1)
    rates = spark.createDataFrame([("EUR", day, 2.0), ("EUR", day + dt.timedelta(2), 3.0), ("EUR", day + dt.timedelta(3), None)], "curcd string, datadate date, usdconv double")
    held = {(r.datadate - day).days: (r.usdconv, (r.rated - day).days) for r in rates_held(rates, 3).collect()}
    assert held == {0: (2.0, 0), 1: (2.0, 0), 2: (3.0, 2), 3: (3.0, 2), 4: (3.0, 2), 5: (3.0, 2)}


def test_daily_peaks_equal_a_plain_search(spark, root, data_dir):
    import duckdb

    t = {n: f"read_parquet('{root}/{n}.parquet')" for n in ("global_security", "global_company", "fx_daily")}
    excluded = ", ".join(f"'{k}'" for k in CFG.exclude_companies), ", ".join(f"'{c}'" for c in CFG.exclude_countries)
    wanted = duckdb.sql(f"""
        WITH rates AS (SELECT f.tocurd cur, f.datadate, f.exratd / u.exratd rate FROM {t['fx_daily']} f JOIN {t['fx_daily']} u
                       ON f.datadate = u.datadate AND u.tocurd = 'USD' WHERE f.exratd / u.exratd > 0),
        quotes AS (SELECT s.*, c.conm, c.loc FROM {t['global_security']} s JOIN {t['global_company']} c USING (gvkey)
                   WHERE tpci = '0' AND qunit = 1 AND datadate BETWEEN DATE '1998-12-01' AND DATE '2024-12-31'
                   AND gvkey NOT IN ({excluded[0]}) AND coalesce(loc NOT IN ({excluded[1]}), true) AND least(prccd, ajexdi, trfd) >= 0.01
                   AND NOT isnan(prccd + ajexdi + trfd + cshoc) AND prccd + ajexdi + trfd + cshoc IS NOT NULL),
        caps AS (SELECT q.*, prccd / rate * cshoc / 1e9 cap, r.datadate < q.datadate older
                 FROM quotes q ASOF JOIN rates r ON q.curcdd = r.cur AND q.datadate >= r.datadate WHERE q.datadate - r.datadate <= 7)
        SELECT gvkey, max(cap) peak, arg_max(datadate, (cap, -datediff('day', DATE '1970-01-01', datadate))) peak_date, max(cap) FILTER (monthend = 1) month_end_peak,
               count(*) FILTER (older) older_rates FROM caps GROUP BY gvkey""").fetchall()
    found = studies.daily_peak_caps(spark, root).collect()
    assert_close(by_key(found, "gvkey"), {(r[0],): dict(zip(("peak", "peak_date", "month_end_peak", "older_rates"), r[1:])) for r in wanted},
                 ("peak", "peak_date", "month_end_peak", "older_rates"))
    assert all(r.daily_only == (r.peak >= 0.1 and (r.month_end_peak or 0) < 0.1) for r in found)


def test_updated_quotes_keep_the_staged_ones(spark, root):
    none = Tables(spark, root).quote_updates.limit(0)
    inputs = studies._extracted(spark, root, ExtractConfig())
    assert apply_updates(inputs.quotes, latest_updates(none)).count() == inputs.quotes.count()
    assert studies.updated_quotes(spark, root).count() > 0
