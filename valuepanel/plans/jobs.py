"""Runnable jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the input tables
(``<root>/<name>.parquet``) plus its own parameters, and returns a DataFrame.
Jobs that must write (the staged inputs, the panel, the panel export) write to
a fresh folder under the shared folder named by ``spark.checkpoint.dir``
unless an output path is given.

Quote-level jobs expose one stage of the build each; explorer jobs run over
the published panel; ``leaderboard_from_feeds`` chains the build and the
explorer.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuepanel import schemas
from valuepanel.config import BuildConfig, ExplorerConfig, ExtractConfig
from valuepanel.functions.columns import display_name
from valuepanel.operators import compare, explore as ex
from valuepanel.operators.attrition import quote_attrition as attrition
from valuepanel.operators.checks import check_master_keys as master_key_violations
from valuepanel.operators.checks import require_empty, unequal_rows, zero_sum_residuals
from valuepanel.operators.fx import attach_fx, usd_cross_rates as cross_rates
from valuepanel.operators.panel import VALUE_COLUMNS, cash_decomposition, company_lifetime as lifetime_table
from valuepanel.operators.panel import lifetime_leaders as leaders
from valuepanel.operators.ranking import top_bottom as cut_top_bottom
from valuepanel.operators.returns import RETURN_COLUMNS
from valuepanel.operators import securities as sec
from valuepanel.plans.build import build_tables, run_build, write_panel
from valuepanel.plans.leaderboard import explorer_slice, leaderboard
from valuepanel.plans.stage import Extracted, Staged, extract_inputs, stage_inputs as stage, write_staged
from valuepanel.session import new_output_path
from valuepanel.sources.extract import extract_companies as company_columns
from valuepanel.sources.extract import extract_global, extract_na, extract_panel_subset as panel_subset
from valuepanel.sources.tables import Tables
from valuepanel.sources.text import NULL_TOKEN, read_fx, read_panel, read_securities


# ---------------------------------------------------------------- inputs

def _staged(spark: SparkSession, root: str, extract: ExtractConfig = ExtractConfig(), check: bool = True) -> Staged:
    t = Tables(spark, root)
    return stage(t.na_security, t.global_security, t.na_company, t.global_company, t.fx_daily, extract, check)


def _extracted(spark: SparkSession, root: str, extract: ExtractConfig = ExtractConfig()) -> Extracted:
    t = Tables(spark, root)
    return extract_inputs(t.na_security, t.global_security, t.na_company, t.global_company, t.fx_daily, extract)


def _build(spark: SparkSession, root: str, cfg: BuildConfig, extract: ExtractConfig | None = None):
    return build_tables(_extracted(spark, root, cfg.extract(extract)), cfg)


def _rated(spark: SparkSession, root: str, cfg: BuildConfig, extract: ExtractConfig | None = None) -> DataFrame:
    """Staged quotes (with master attributes) and their same-day USD rate."""
    staged = _staged(spark, root, cfg.extract(extract))
    rated = attach_fx(staged.quotes(), cross_rates(staged.fx), cfg.max_broadcast_rate_rows, staged.fx.count())
    return rated.select(*schemas.RATED_COLUMNS)


def _panel_tables(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return t.published_panel, t.gics_sectors, t.country_codes


# ---------------------------------------------------------------- extract

def extract_na_securities(spark: SparkSession, root: str, extract: ExtractConfig = ExtractConfig()) -> DataFrame:
    """Primary ordinary North American monthly quotes with positive shares in the date range."""
    return extract_na(Tables(spark, root).na_security, extract)


def extract_global_securities(spark: SparkSession, root: str, extract: ExtractConfig = ExtractConfig()) -> DataFrame:
    """Month-end ordinary unit-quoted global quotes in the date range."""
    return extract_global(Tables(spark, root).global_security, extract)


def extract_companies(spark: SparkSession, root: str) -> DataFrame:
    """Both company masters' attributes in one table, tagged by feed."""
    t = Tables(spark, root)
    na = company_columns(t.na_company).select(F.lit("na").alias("feed"), "*")
    gl = company_columns(t.global_company).select(F.lit("global").alias("feed"), "*")
    return na.unionByName(gl)


def check_master_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys within each company master; raises when there is any."""
    t = Tables(spark, root)
    violations = master_key_violations(t.na_company, t.global_company)
    require_empty(violations, "a company master holds a key twice")
    return violations


def stage_inputs(spark: SparkSession, root: str, extract: ExtractConfig = ExtractConfig(),
                 out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Extract and stage both feeds and the rates; returns the staged quotes read back, harmonised."""
    staged = _staged(spark, root, extract)
    out_dir = out_dir or new_output_path(spark, "staged")
    paths = write_staged(staged, out_dir, fmt)
    if fmt == "csv":
        back = Staged(read_securities(spark, paths["na_security"], "na"),
                      read_securities(spark, paths["global_security"], "global"),
                      read_fx(spark, paths["fx"]))
        require_empty(unequal_rows(_as_read(staged.fx), back.fx), "exchange rates changed on their way through text")
    else:
        back = Staged(spark.read.parquet(paths["na_security"]), spark.read.parquet(paths["global_security"]),
                      spark.read.parquet(paths["fx"]))
    return back.quotes()


def _as_read(fx: DataFrame) -> DataFrame:
    """Exchange rates as text returns them: the text that marks a missing value comes back missing."""
    text = [f.name for f in schemas.FX.fields if f.dataType.typeName() == "string"]
    return fx.select(*[F.nullif(F.col(c), F.lit(NULL_TOKEN)).alias(c) if c in text else F.col(c) for c in schemas.FX.fieldNames()])


def staged_text_round_trip(spark: SparkSession, root: str, extract: ExtractConfig = ExtractConfig(),
                           out_dir: str | None = None) -> DataFrame:
    """The staged quotes written as headed text and read back; raises if the exchange rates come back changed."""
    return stage_inputs(spark, root, extract, out_dir, fmt="csv")


# ---------------------------------------------------------------- quotes

def usd_cross_rates(spark: SparkSession, root: str) -> DataFrame:
    """Local currency units per US dollar for every currency and day."""
    return cross_rates(Tables(spark, root).fx_daily)


def quotes_with_rates(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """Staged quotes with their same-day USD conversion rate."""
    return _rated(spark, root, cfg)


def exclude_entities(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """Rated quotes without the excluded companies and headquarters countries."""
    return sec.exclude_entities(_rated(spark, root, cfg), cfg.exclude_companies, cfg.exclude_countries)


def valid_quotes(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """Rated quotes whose price, factors and shares are present and above the floor."""
    return sec.valid_quotes(_rated(spark, root, cfg), cfg.floor)


def study_window(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """Rated quotes inside the study window (with the seeding December)."""
    return sec.study_window(_rated(spark, root, cfg), cfg.first_year, cfg.last_year)


def usd_quotes(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """Cleaned quotes valued in US dollars."""
    return sec.usd_quotes(_rated(spark, root, cfg), cfg)


def peak_market_cap(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """Each company's peak USD market cap over its cleaned quotes."""
    tables = _build(spark, root, cfg)
    return sec.peak_market_cap(tables.usd, sec.company_attributes(tables.inputs.masters), cfg.exclude_countries)


def size_screen(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """Cleaned quotes of companies whose peak cap reaches the minimum size."""
    tables = _build(spark, root, cfg)
    attributes = sec.company_attributes(tables.inputs.masters)
    return sec.size_screen(tables.usd, attributes, cfg.min_cap, cfg.exclude_countries).select(*schemas.USD_COLUMNS)


def quote_attrition(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig(),
                    extract: ExtractConfig = ExtractConfig()) -> DataFrame:
    """How many extracted quotes the build used, by feed and year, and which rule dropped the others."""
    tables = _build(spark, root, cfg, extract)
    inputs = tables.inputs
    return attrition(inputs.quotes, sec.company_attributes(inputs.masters), cross_rates(inputs.fx), inputs.fx.count(),
                     tables.monthly, tables.returns, cfg)


def one_issue_per_month(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """One quote per screened company and month."""
    return _build(spark, root, cfg).monthly.select(*schemas.USD_COLUMNS)


def month_ordinals(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """Observed months numbered from zero."""
    return _build(spark, root, cfg).ordinals


def company_month_returns(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """Monthly USD total return and opening cap per company."""
    return _build(spark, root, cfg).returns.select(*RETURN_COLUMNS)


def return_check(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """Supplied North American one-month returns against returns recomputed in the quote currency."""
    r = _build(spark, root, cfg).returns.where((F.col("feed") == "na") & F.col("trt1m").isNotNull())
    supplied = F.col("trt1m") / F.lit(100.0)
    return r.select("gvkey", "iid", "month", supplied.alias("supplied"), F.col("local_tsr").alias("local"),
                    (F.col("local_tsr") - supplied).alias("diff"))


def market_table(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """Market return, index, cap index and discount factor per return month."""
    return _build(spark, root, cfg).market


def company_month_values(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """Company-month excess returns in discounted dollars with their cash decomposition."""
    return _build(spark, root, cfg).values.select(*VALUE_COLUMNS)


# ---------------------------------------------------------------- panel

def _checked_panel(spark: SparkSession, root: str, cfg: BuildConfig, extract: ExtractConfig | None = None,
                   out_path: str | None = None, fmt: str = "parquet") -> DataFrame:
    return run_build(_extracted(spark, root, cfg.extract(extract)), cfg, out_path, fmt)


def build_panel(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig(),
                out_path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Build, check and write the company-year panel from the raw feeds; returns it read back."""
    return _checked_panel(spark, root, cfg, out_path=out_path or new_output_path(spark, "panel"), fmt=fmt)


def panel_cash_decomposition(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """Each company-year's value created, split into discounted payouts and price gains."""
    return cash_decomposition(_build(spark, root, cfg).values)


def panel_replication(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """The panel built from the raw feeds next to the published one."""
    return compare.panel_replication(_checked_panel(spark, root, cfg), Tables(spark, root).published_panel)


def exclusion_effect(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """Every company's lifetime value with and without the excluded companies and countries."""
    whole = replace(cfg, exclude_companies=(), exclude_countries=())
    return compare.exclusion_effect(_checked_panel(spark, root, cfg), _checked_panel(spark, root, whole))


def zero_sum_check(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """Per-year residual of the built panel's value; raises when any year fails."""
    panel = _checked_panel(spark, root, cfg)
    return zero_sum_residuals(panel, cfg.zero_sum_abs_tol, cfg.zero_sum_rel_tol)


def company_lifetime(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """Lifetime row per company of the built panel, ranked by value created."""
    return lifetime_table(_checked_panel(spark, root, cfg))


def lifetime_leaders(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig(), k: int = 10) -> DataFrame:
    """The companies that created and destroyed the most value over their life."""
    return leaders(lifetime_table(_checked_panel(spark, root, cfg)), k)


def leaderboard_from_feeds(spark: SparkSession, root: str, cfg: BuildConfig = BuildConfig(),
                           explorer: ExplorerConfig = ExplorerConfig()) -> DataFrame:
    """Build the panel from the raw feeds, then rank companies over its last twenty years."""
    panel = _checked_panel(spark, root, cfg)
    t = Tables(spark, root)
    return leaderboard(panel, t.gics_sectors, t.country_codes, explorer)


# ---------------------------------------------------------------- published panel

def extract_panel_subset(spark: SparkSession, root: str, first_year: int = 2009, last_year: int = 2018,
                         loc: str = "USA", gsubind_from: int = 35200000, gsubind_below: int = 35210000) -> DataFrame:
    """Published panel rows for a year range, one country and a half-open industry range."""
    return panel_subset(Tables(spark, root).published_panel, first_year, last_year, loc, gsubind_from, gsubind_below)


def export_panel(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Copy the whole published panel to headed text ordered by company and year; returns it read back."""
    out_path = out_path or new_output_path(spark, "panel-export")
    write_panel(Tables(spark, root).published_panel, out_path, fmt="csv")
    return read_panel(spark, out_path)


def labelled_panel(spark: SparkSession, root: str) -> DataFrame:
    """Published company-years with industry group, sector and country labels."""
    return ex.labelled_panel(*_panel_tables(spark, root))


def sector_domain(spark: SparkSession, root: str) -> DataFrame:
    """Sectors a user can choose, by industry group code."""
    return ex.sector_domain(labelled_panel(spark, root))


def country_domain(spark: SparkSession, root: str) -> DataFrame:
    """Countries a user can choose, largest total market cap first."""
    return ex.country_domain(labelled_panel(spark, root))


def year_bounds(spark: SparkSession, root: str, window_years: int = 20) -> DataFrame:
    """First and last panel year and the default window start."""
    return ex.year_bounds(Tables(spark, root).published_panel, window_years)


def slice_panel(spark: SparkSession, root: str, explorer: ExplorerConfig = ExplorerConfig()) -> DataFrame:
    """Labelled company-years of the chosen years, sector and country."""
    return explorer_slice(labelled_panel(spark, root), explorer)


def company_totals(spark: SparkSession, root: str, explorer: ExplorerConfig = ExplorerConfig()) -> DataFrame:
    """Value created per company over the slice, with its latest labels."""
    return ex.company_totals(slice_panel(spark, root, explorer))


def country_totals(spark: SparkSession, root: str, explorer: ExplorerConfig = ExplorerConfig()) -> DataFrame:
    """Value created per country over the slice."""
    return ex.country_totals(company_totals(spark, root, explorer))


def sector_totals(spark: SparkSession, root: str, explorer: ExplorerConfig = ExplorerConfig()) -> DataFrame:
    """Value created per sector over the slice."""
    return ex.sector_totals(company_totals(spark, root, explorer))


def merge_by_name(spark: SparkSession, root: str, explorer: ExplorerConfig = ExplorerConfig()) -> DataFrame:
    """Company totals merged by display name."""
    return ex.merge_by_name(company_totals(spark, root, explorer), explorer.name_length)


def search_names(spark: SparkSession, root: str, explorer: ExplorerConfig = ExplorerConfig()) -> DataFrame:
    """Merged company rows whose display name matches the search pattern."""
    return ex.search_names(merge_by_name(spark, root, explorer), explorer.pattern)


def top_bottom(spark: SparkSession, root: str, explorer: ExplorerConfig = ExplorerConfig()) -> DataFrame:
    """Best and worst searched company rows, ties included."""
    return cut_top_bottom(search_names(spark, root, explorer), explorer.nco)


def leaderboard_companies(spark: SparkSession, root: str, explorer: ExplorerConfig = ExplorerConfig()) -> DataFrame:
    """Company leaderboard over the published panel."""
    return leaderboard(*_panel_tables(spark, root), _level(explorer, "companies"))


def leaderboard_countries(spark: SparkSession, root: str, explorer: ExplorerConfig = ExplorerConfig()) -> DataFrame:
    """Country leaderboard over the published panel."""
    return leaderboard(*_panel_tables(spark, root), _level(explorer, "countries"))


def leaderboard_sectors(spark: SparkSession, root: str, explorer: ExplorerConfig = ExplorerConfig()) -> DataFrame:
    """Sector leaderboard over the published panel."""
    return leaderboard(*_panel_tables(spark, root), _level(explorer, "sectors"))


def chart_series(spark: SparkSession, root: str, explorer: ExplorerConfig = ExplorerConfig()) -> DataFrame:
    """Bar-chart data of the company leaderboard."""
    return ex.chart_series(leaderboard_companies(spark, root, explorer))


def leaderboard_table(spark: SparkSession, root: str, explorer: ExplorerConfig = ExplorerConfig()) -> DataFrame:
    """The company leaderboard as a rounded table, highest value first."""
    return ex.report_table(leaderboard_companies(spark, root, explorer))


def country_table(spark: SparkSession, root: str, explorer: ExplorerConfig = ExplorerConfig()) -> DataFrame:
    """The country leaderboard as a rounded table: country, value, number of companies."""
    return ex.group_report_table(leaderboard_countries(spark, root, explorer), "country")


def sector_table(spark: SparkSession, root: str, explorer: ExplorerConfig = ExplorerConfig()) -> DataFrame:
    """The sector leaderboard as a rounded table: sector, value, number of companies."""
    return ex.group_report_table(leaderboard_sectors(spark, root, explorer), "sector")


def display_names(spark: SparkSession, root: str, name_length: int = 30) -> DataFrame:
    """The display name of every master name, tagged by feed."""
    t = Tables(spark, root)
    na = t.na_company.select(F.lit("na").alias("feed"), "gvkey", "conm")
    gl = t.global_company.select(F.lit("global").alias("feed"), "gvkey", "conm")
    return na.unionByName(gl).withColumn("name", display_name("conm", name_length))


def _level(explorer: ExplorerConfig, level: str) -> ExplorerConfig:
    return replace(explorer, level=level)


__all__ = [
    "build_panel", "chart_series", "check_master_keys", "company_lifetime", "company_month_returns",
    "company_month_values", "company_totals", "country_domain", "country_table", "country_totals", "display_names",
    "exclude_entities", "exclusion_effect", "export_panel", "extract_companies", "extract_global_securities",
    "extract_na_securities", "extract_panel_subset", "labelled_panel", "leaderboard_companies",
    "leaderboard_countries", "leaderboard_from_feeds", "leaderboard_sectors", "leaderboard_table",
    "lifetime_leaders", "market_table", "merge_by_name", "month_ordinals", "one_issue_per_month",
    "panel_cash_decomposition", "panel_replication", "peak_market_cap", "quote_attrition", "quotes_with_rates", "return_check", "search_names", "sector_domain",
    "sector_table", "sector_totals", "size_screen", "slice_panel", "stage_inputs", "staged_text_round_trip",
    "study_window", "top_bottom",
    "usd_cross_rates", "usd_quotes", "valid_quotes", "year_bounds", "zero_sum_check",
]
