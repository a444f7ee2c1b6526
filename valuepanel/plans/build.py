"""The panel build: from extracted quotes, masters and rates to the company-year panel.

Physical shape of the build, for a quote scan of any size:

1. The scan of both feeds is filtered and projected at the source, joined to
   the broadcast rate table, cleaned and valued in USD - all narrow.
2. One quote per feed, company and month is chosen by an aggregate that
   combines map-side, together with each month's peak cap.  This is the only
   shuffle of quote rows, and it ships at most one row per feed, company and
   month from each task, however busy a company is.
3. Those rows are repartitioned by company and joined to one row of master
   attributes per company; the choice across feeds and the size screen then
   run within that partitioning.  The screened company-months are
   checkpointed, as three later stages read them.
4. The lagged returns shuffle the company-months by company and are
   checkpointed with the columns that later stages need, so that the market and
   the values read them instead of computing them again; the company-year
   roll-up reuses that partitioning.
5. The observed months and the market are aggregated to one row per month
   and broadcast back; they are bounded by the study window.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuepanel import schemas
from valuepanel.config import BuildConfig
from valuepanel.operators.checks import require_zero_sum
from valuepanel.operators.fx import attach_fx, usd_cross_rates
from valuepanel.operators.market import market_table
from valuepanel.operators.panel import company_month_values, company_year
from valuepanel.operators.returns import RETURN_COLUMNS, attach_month_ordinal, company_month_returns, month_ordinals
from valuepanel.operators.securities import (
    attach_feed_master, company_attributes, exclude_entities, pick_per_month, usd_quotes,
)
from valuepanel.plans.stage import Extracted
from valuepanel.session import checkpointed, new_output_path
from valuepanel.sources.text import read_panel, write_text


def screen_monthly(monthly: DataFrame, min_cap: float, by: tuple[str, ...] = ()) -> DataFrame:
    """Keep company-months of companies whose peak cap, added as ``peak``, reaches ``min_cap``.

    The peak over all quotes equals the peak over the company-months' maxima
    (NULL if any quote lacked a cap), so the screen runs on one row per
    company-month within the company partitioning rather than on raw quotes.
    """
    company = Window.partitionBy(*by, "gvkey")
    complete = F.min(F.col("_mc_complete").cast("int")).over(company) == 1
    peak = F.when(complete, F.max("_mc_max").over(company))
    return (monthly.withColumn("peak", peak)
                   .where(F.col("peak") >= F.lit(min_cap))
                   .drop("_mc_max", "_mc_complete"))


class BuildTables:
    """The stages of one build, each computed on first use.

    ``monthly`` (one row per screened company-month) feeds three consumers:
    the observed months, the returns and, through them, the market.  It is
    checkpointed to the shared folder when first used, so the quote scan, the
    rate join and the deduplication run once, retried tasks read the stored
    rows, and no cached table outlives the build.

    ``by`` names master attributes that split the quotes into markets of their own
    (``('loc',)``: one for each headquarters country), all built in one pass; quotes
    without one of them are left out.
    """

    def __init__(self, inputs: Extracted, cfg: BuildConfig = BuildConfig(), by: tuple[str, ...] = ()) -> None:
        self.inputs, self.cfg, self.by = inputs, cfg, by

    @cached_property
    def rated(self) -> DataFrame:
        """Quotes with their same-day USD rate (no master attributes yet)."""
        fx = self.inputs.fx
        return attach_fx(self.inputs.quotes, usd_cross_rates(fx), self.cfg.max_broadcast_rate_rows, fx.count())

    @cached_property
    def usd(self) -> DataFrame:
        """Cleaned quotes in USD; the country exclusion waits for the master attributes."""
        return usd_quotes(self.rated, replace(self.cfg, exclude_countries=()))

    def company_months(self) -> DataFrame:
        """Screened company-months, with each company's peak cap, as a lazy plan over the quote scan."""
        per_feed = pick_per_month(self.usd, ("feed", "gvkey"), with_peak=True).repartition("gvkey")
        attached = attach_feed_master(per_feed, company_attributes(self.inputs.masters))
        attached = exclude_entities(attached, (), self.cfg.exclude_countries)
        if self.by:
            attached = attached.dropna(subset=list(self.by))
        monthly = screen_monthly(pick_per_month(attached, (*self.by, "gvkey"), with_peak=True), self.cfg.min_cap, self.by)
        return monthly.select(*schemas.USD_COLUMNS, "peak")

    @cached_property
    def monthly(self) -> DataFrame:
        return checkpointed(self.company_months())

    @cached_property
    def ordinals(self) -> DataFrame:
        return month_ordinals(self.monthly, self.by)

    @cached_property
    def returns(self) -> DataFrame:
        returns = company_month_returns(attach_month_ordinal(self.monthly, self.ordinals, self.by), self.by)
        return checkpointed(returns.select(*RETURN_COLUMNS, "feed", "trt1m", "local_tsr"))

    @cached_property
    def market(self) -> DataFrame:
        return market_table(self.returns, self.cfg.base_year, self.by)

    @cached_property
    def values(self) -> DataFrame:
        return company_month_values(self.returns, self.market, self.by)

    @cached_property
    def panel(self) -> DataFrame:
        return company_year(self.values, self.by)


def build_tables(inputs: Extracted, cfg: BuildConfig = BuildConfig(), by: tuple[str, ...] = ()) -> BuildTables:
    """All build stages over the extracted quotes, masters and rates."""
    return BuildTables(inputs, cfg, by)


def run_build(inputs: Extracted, cfg: BuildConfig = BuildConfig(),
              out_path: str | None = None, fmt: str = "parquet", by: tuple[str, ...] = ()) -> DataFrame:
    """Build, check and write the panel; returns the written panel read back.

    The panel is computed once (persisted), checked to sum to zero in every
    year (raising otherwise) and only then written, ordered by company and
    year, to ``out_path`` or to a fresh folder under the shared folder.  The
    returned table reads the written files, so later queries start from them.
    """
    return checked_panel(build_tables(inputs, cfg, by).panel, cfg, out_path, fmt, by)


def checked_panel(panel: DataFrame, cfg: BuildConfig = BuildConfig(), out_path: str | None = None,
                  fmt: str = "parquet", by: tuple[str, ...] = ()) -> DataFrame:
    """The written panel read back; raises before writing if value does not sum to zero in a year."""
    spark = panel.sparkSession
    panel = panel.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        require_zero_sum(panel, cfg.zero_sum_abs_tol, cfg.zero_sum_rel_tol, by)
        path = out_path or new_output_path(spark, "panel")
        write_panel(panel, path, fmt, by)
    finally:
        panel.unpersist()
    if fmt == "csv":
        return read_panel(spark, path)
    return spark.read.parquet(path).select(*panel.columns)


def write_panel(panel: DataFrame, path: str, fmt: str = "parquet", by: tuple[str, ...] = ()) -> None:
    """Write the panel's ten columns ordered by ``gvkey`` and ``year``, within the columns of ``by``.

    The sort range-partitions the rows, so part files hold consecutive key
    ranges in file-name order and no single task writes the whole panel.
    ``fmt='csv'`` writes headed text with ``NA`` for missing values.
    """
    columns = [*by, *(c for c in schemas.PANEL_COLUMNS if c not in by)]
    ordered = panel.select(*columns).orderBy(*by, "gvkey", "year")
    if fmt == "csv":
        write_text(ordered, path)
    else:
        ordered.write.parquet(path)
