"""Rows at the edges stay: years of the study window, ranks at a cut-off, text with quotes and line breaks."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from valuepanel.config import BuildConfig, ExtractConfig
from valuepanel.operators.market import market_table
from valuepanel.operators.ranking import top_bottom
from valuepanel.plans import jobs
from valuepanel.sources.text import read_lookup, write_text


def test_build_holds_both_end_years(spark, data_dir):
    panel = jobs.build_panel(spark, str(data_dir / "sf0.001"), BuildConfig(first_year=1998, last_year=2024))
    assert panel.agg(F.min("year"), F.max("year")).first()[:] == (1998, 2024)


def test_extract_dates_must_cover_the_window():
    with pytest.raises(ValueError, match="do not cover"):
        BuildConfig().extract(ExtractConfig(date(2005, 1, 1), date(2025, 1, 1)))


def test_cut_off_rows_stay(spark):
    rows = spark.range(30_000).select((F.col("id") % 60).alias("name"), (F.rand(3) / 7).alias("v")).repartition(8)
    totals = rows.groupBy("name").agg(F.sum("v").alias("liva"))
    assert len(top_bottom(totals, 20).collect()) == 20


def test_missing_base_month_raises_at_once(spark):
    returns = spark.createDataFrame([(200001, 1.0, 0.1)], "month int, mcbeg double, usdtsr double")
    for table in (returns, returns.limit(0)):
        with pytest.raises(ValueError, match="no market return"):
            market_table(table, 2024)


def test_standard_csv(spark, out_dir):
    names = ['The ""Big"" Land, x', 'a "b" c', "back\\slash", "two\nlines", "comma, here"]  # made up for the test
    path = f"{out_dir}/labels"
    write_text(spark.createDataFrame([(str(i), n) for i, n in enumerate(names)], "loc string, country string").coalesce(1), path)
    assert [r.country for r in read_lookup(spark, path, "countries").orderBy("loc").collect()] == names
    with open(next(Path(path).glob("part-*")), newline="") as lines:
        assert [row[1] for row in csv.reader(lines)][1:] == names
