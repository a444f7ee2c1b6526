"""Extracts from the raw source tables.

Each extract is a filter and a projection over any DataFrame (Parquet, JDBC,
...).  Written declaratively, the predicates and the column list reach the scan:
Parquet skips row groups by statistics and JDBC sends them to the database.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuepanel import schemas
from valuepanel.config import ExtractConfig
from valuepanel.functions.columns import date_column


def _raw_yyyymmdd_range(c: str, start: date, end: date):
    """Range test on a yyyymmdd integer column, written so Parquet can push it down."""
    lo = start.year * 10000 + start.month * 100 + start.day
    hi = end.year * 10000 + end.month * 100 + end.day
    return F.col(c).between(lo, hi)


def extract_na(sec: DataFrame, cfg: ExtractConfig = ExtractConfig()) -> DataFrame:
    """Primary ordinary North American monthly quotes with positive shares, dates inclusive.

    ``datadate`` may be a date or a yyyymmdd number; it comes out as a date.
    A NULL in a filter column fails the filter.
    """
    day = date_column(sec, "datadate")
    in_range = day.between(F.lit(cfg.start), F.lit(cfg.end))
    if dict(sec.dtypes)["datadate"] in ("int", "bigint"):
        # The integer comparison lets the scan skip data by statistics; for
        # valid yyyymmdd values it agrees with the date comparison.
        in_range = _raw_yyyymmdd_range("datadate", cfg.start, cfg.end) & in_range
    cols = [day.alias("datadate") if c == "datadate" else F.col(c) for c in schemas.NA_EXTRACT_COLUMNS]
    return (sec.where((F.col("primiss") == "P") & (F.col("tpci") == "0") & (F.col("cshom") > 0) & in_range)
               .select(*cols))


def extract_global(sec: DataFrame, cfg: ExtractConfig = ExtractConfig()) -> DataFrame:
    """Month-end ordinary global quotes in unit quotation, dates inclusive.

    Shares are not filtered: NULL or zero ``cshoc`` stays, with zero weight later.
    """
    day = date_column(sec, "datadate")
    in_range = day.between(F.lit(cfg.start), F.lit(cfg.end))
    cols = [day.alias("datadate") if c == "datadate" else F.col(c) for c in schemas.GLOBAL_EXTRACT_COLUMNS]
    return (sec.where((F.col("monthend") == 1) & (F.col("tpci") == "0") & (F.col("qunit") == 1) & in_range)
               .select(*cols))


def extract_companies(master: DataFrame) -> DataFrame:
    """The company attributes used by the build: key, name, industry, country, listing."""
    return master.select("gvkey", "conm", "gsubind", "loc", "stko")


def extract_fx(fx: DataFrame) -> DataFrame:
    """The full exchange-rate table, unchanged."""
    return fx.select(*schemas.FX.fieldNames())


def extract_panel_subset(panel: DataFrame, first_year: int = 2009, last_year: int = 2018,
                         loc: str = "USA", gsubind_from: int = 35200000,
                         gsubind_below: int = 35210000) -> DataFrame:
    """Panel rows for inclusive years, one country and a half-open industry-code range."""
    return panel.where(
        F.col("year").between(first_year, last_year)
        & (F.col("loc") == loc)
        & (F.col("gsubind") >= gsubind_from)
        & (F.col("gsubind") < gsubind_below)
    )
