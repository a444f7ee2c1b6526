"""Properties of the build and the explorer that hold for any input."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from valuepanel.config import BuildConfig, ExplorerConfig
from valuepanel.operators import explore as ex
from valuepanel.plans import jobs
from valuepanel.plans.build import build_tables
from valuepanel.plans.leaderboard import level_rows
from valuepanel.plans.stage import extract_inputs
from valuepanel.sources.tables import Tables

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, str(data_dir / FOLDER))


def _panel(tables, cfg, shuffle=False):
    na, gl = tables.na_security, tables.global_security
    if shuffle:
        na, gl = na.repartition(7, F.rand(3)), gl.repartition(5, F.rand(5))
    inputs = extract_inputs(na, gl, tables.na_company, tables.global_company, tables.fx_daily)
    return build_tables(inputs, cfg).panel


def _by_key(df):
    return {(r.gvkey, r.year): r for r in df.collect()}


def test_base_year_scales_value_and_keeps_log_returns(tables):
    a = _by_key(_panel(tables, BuildConfig()))
    b = _by_key(_panel(tables, BuildConfig(base_year=2010)))
    assert a.keys() == b.keys()
    ratios = [b[k].liva / a[k].liva for k in a if abs(a[k].liva) > 1e-6]
    assert max(ratios) == pytest.approx(min(ratios), rel=1e-9)
    for k in a:
        assert b[k].ler == pytest.approx(a[k].ler, abs=1e-12)


def test_input_order_changes_nothing(tables):
    a = _by_key(_panel(tables, BuildConfig()))
    b = _by_key(_panel(tables, BuildConfig(), shuffle=True))
    assert a.keys() == b.keys()
    for k in a:
        assert b[k].liva == pytest.approx(a[k].liva, abs=1e-12)
        assert (b[k].conm, b[k].nmo, b[k].mcbeg) == (a[k].conm, a[k].nmo, a[k].mcbeg)


def test_value_telescopes_into_cash_and_caps(spark, data_dir):
    """Over an unbroken run, value = discounted cash + closing cap - opening cap grown by the market."""
    b = jobs._build(spark, str(data_dir / FOLDER), BuildConfig())
    v = b.values.toPandas().sort_values(["gvkey", "month"])
    months = b.ordinals.toPandas().set_index("month")["monthno"]
    v["no"] = v["month"].map(months)
    checked = 0
    for _, g in v.groupby("gvkey"):
        run = g[g["no"].diff().fillna(1).eq(1).cumprod().astype(bool)]
        if len(run) < 3 or run["iid"].nunique() != 1:
            continue
        first, last = run.iloc[0], run.iloc[-1]
        rhs = (run["livac"].sum() + last["mcend"] * last["delta"]
               - first["mcbeg"] * first["delta"] * (1 + first["mkttsr"]))
        assert run["liva"].sum() == pytest.approx(rhs, abs=1e-9)
        checked += 1
    assert checked > 5


def test_unfiltered_totals_agree_across_levels(spark, data_dir):
    labelled = jobs.labelled_panel(spark, str(data_dir / FOLDER))
    cfg = ExplorerConfig(first_year=1900, last_year=2100)
    sums = {lvl: level_rows(labelled, replace(cfg, level=lvl)).agg(F.sum("liva")).first()[0]
            for lvl in ("companies", "countries", "sectors")}
    assert sums["companies"] == pytest.approx(sums["countries"], abs=1e-9)
    assert sums["companies"] == pytest.approx(sums["sectors"], abs=1e-9)
    nco = level_rows(labelled, replace(cfg, level="countries")).agg(F.sum("nco")).first()[0]
    assert nco == ex.company_totals(labelled).count()


def test_positions_are_a_permutation(spark, data_dir):
    lt = jobs.company_lifetime(spark, str(data_dir / FOLDER)).toPandas().sort_values("rank")
    assert list(lt["rank"]) == list(range(1, len(lt) + 1))
    assert list(lt["liva"]) == sorted(lt["liva"], reverse=True)
    assert lt["cumliva"].iloc[-1] == pytest.approx(lt["liva"].sum(), abs=1e-9)


def test_exclusion_tables_match_exclusion_lists(spark, tables):
    cfg = BuildConfig()
    as_tables = replace(cfg, exclude_companies=spark.createDataFrame([(k,) for k in cfg.exclude_companies], "k string"),
                        exclude_countries=spark.createDataFrame([(c,) for c in cfg.exclude_countries], "c string"))
    a = _by_key(_panel(tables, cfg))
    b = _by_key(_panel(tables, as_tables))
    assert a.keys() == b.keys()
    for k in a:
        assert b[k].liva == pytest.approx(a[k].liva, abs=1e-12)
