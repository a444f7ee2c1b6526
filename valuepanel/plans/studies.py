"""Jobs that ask how the panel depends on its choices, and what its inputs get wrong.

Each takes a Spark session and the folder of input tables (``<root>/<name>.parquet``) plus
its own parameters, as the jobs of :mod:`valuepanel.plans.jobs` do.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuepanel import schemas
from valuepanel.config import BuildConfig, ExtractConfig
from valuepanel.operators import names, periods, peaks, ranges, stability, suspects, thresholds
from valuepanel.operators.checks import require_zero_sum
from valuepanel.operators.compare import panel_changes
from valuepanel.operators.explore import labelled_panel
from valuepanel.operators.fx import attach_fx, usd_cross_rates
from valuepanel.operators.panel import company_lifetime
from valuepanel.operators.securities import attach_feed_master, company_attributes, valid_quotes
from valuepanel.operators.updates import QUOTE_KEY, VALUES, apply_updates, latest_updates
from valuepanel.plans.build import BuildTables, build_tables, checked_panel, run_build
from valuepanel.plans.stage import Extracted, extract_inputs
from valuepanel.plans.update import update_build
from valuepanel.session import checkpointed, new_output_path
from valuepanel.sources.tables import Tables

MINIMUMS = (0, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10, 25)  # billions of US dollars


def _extracted(spark: SparkSession, root: str, extract: ExtractConfig) -> Extracted:
    t = Tables(spark, root)
    return extract_inputs(t.na_security, t.global_security, t.na_company, t.global_company, t.fx_daily, extract)


def _build(spark: SparkSession, root: str, cfg: BuildConfig) -> BuildTables:
    return build_tables(_extracted(spark, root, cfg.extract()), cfg)


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return labelled_panel(t.published_panel, t.gics_sectors, t.country_codes)


def home_market_panel(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig(), out_path: str | None = None) -> DataFrame:
    """The panel with each company measured against the market of its headquarters country, written and read back."""
    return run_build(_extracted(spark, root, cfg.extract()), cfg, out_path, by=("loc",))


def _updated_quotes(spark: SparkSession, root: str, extract: ExtractConfig) -> tuple[Extracted, DataFrame]:
    """The extracted inputs, and their quotes with all updates applied and master attributes attached."""
    inputs = _extracted(spark, root, extract)
    quotes = inputs.quotes.select(*QUOTE_KEY, *VALUES)
    updated = apply_updates(quotes, latest_updates(Tables(spark, root).quote_updates), extract)
    return inputs, attach_feed_master(updated, company_attributes(inputs.masters))


def updated_quotes(spark: SparkSession, root: str, extract: ExtractConfig = ExtractConfig(), out_path: str | None = None) -> DataFrame:
    """The staged quotes with later corrections, late quotes and withdrawals applied, written and read back."""
    path = out_path or new_output_path(spark, "updated-quotes")
    rows = _updated_quotes(spark, root, extract)[1].select(*QUOTE_KEY, *VALUES, "conm", "gsubind", "loc")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def updated_panel(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig(), out_path: str | None = None) -> DataFrame:
    """Every company-year of the panel before and after the later deliveries; writes the updated panel."""
    stored = _build(spark, root, cfg)
    updated = update_build(stored, Tables(spark, root).quote_updates)
    return panel_changes(checked_panel(stored.panel, cfg), checked_panel(updated.panel, cfg, out_path))


def suspect_quotes(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig(), extract: ExtractConfig = ExtractConfig(),
                   times: float = 3.0, longest: int = 3) -> DataFrame:
    """Quotes whose value jumps and soon jumps back, with the probable cause."""
    inputs, quotes = _updated_quotes(spark, root, extract)
    rates = usd_cross_rates(inputs.fx).where("usdconv > 0")
    rated = attach_fx(valid_quotes(quotes, cfg.floor), rates, cfg.max_broadcast_rate_rows, inputs.fx.count())
    return suspects.suspect_quotes(rated, times, longest)


def cap_threshold_effect(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig(), minimums: Sequence[float] = MINIMUMS) -> DataFrame:
    """Every company's lifetime value under each minimum company size."""
    monthly = _build(spark, root, replace(cfg, min_cap=min(minimums))).monthly
    panels = checkpointed(thresholds.panels_by_minimum(monthly, minimums, cfg.base_year))
    require_zero_sum(panels, cfg.zero_sum_abs_tol, cfg.zero_sum_rel_tol, thresholds.BY)
    return thresholds.lifetime_by_minimum(panels)


def rank_stability(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig(), k: int = 10, redraws: int = 2_000, seed: int = 1) -> DataFrame:
    """How sure each company's place among the best and worst value creators is."""
    tables = _build(spark, root, cfg)
    values = checkpointed(tables.values.select("gvkey", "month", "liva"))
    return stability.rank_stability(values, company_lifetime(tables.panel), k, redraws, seed)


def best_holding_period(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """The months over which holding each company gained most, and lost most, against the market."""
    return periods.best_holding_period(_build(spark, root, cfg).values)


def daily_peak_caps(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig(), days: int = 7) -> DataFrame:
    """Each global company's peak size over all trading days and over month ends."""
    t = Tables(spark, root)
    return peaks.daily_peak_caps(t.global_security, t.global_company, usd_cross_rates(t.fx_daily), cfg, days)


def duplicate_companies(spark: SparkSession, root: str, similarity: float = 0.9) -> DataFrame:
    """Companies whose registered name is nearly that of another key."""
    t = Tables(spark, root)
    return names.duplicate_companies(t.na_company, t.global_company, similarity)


def label_spans(spark: SparkSession, root: str) -> DataFrame:
    """How long each company of the published panel kept its name, country and sector."""
    return periods.label_spans(_labelled(spark, root))


def leaderboard_all_ranges(spark: SparkSession, root: str, nco: int = 20) -> DataFrame:
    """The company leaderboard of the published panel for every range of years."""
    return ranges.leaderboard_all_ranges(_labelled(spark, root), nco)
