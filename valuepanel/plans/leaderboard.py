"""The explorer query: who created and destroyed the most value against the market.

Over a finished panel: label, slice by company-year, total per company, then
either merge companies by display name or total by country or sector, search
by name, and cut to the top and bottom of the ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from valuepanel.config import ExplorerConfig
from valuepanel.operators import explore as ex
from valuepanel.operators.ranking import top_bottom
from valuepanel.session import checkpointed


def explorer_slice(labelled: DataFrame, cfg: ExplorerConfig = ExplorerConfig()) -> DataFrame:
    """Labelled company-years of the configured years, sector and country."""
    lo, hi = cfg.first_year, cfg.last_year
    if lo is None or hi is None:
        d_lo, d_hi = ex.default_years(labelled, cfg.window_years)
        lo = d_lo if lo is None else lo
        hi = d_hi if hi is None else hi
    return ex.slice_panel(labelled, lo, hi, cfg.sector, cfg.country)


def level_rows(labelled: DataFrame, cfg: ExplorerConfig = ExplorerConfig()) -> DataFrame:
    """One row per company name, country or sector for the slice, before search and cut."""
    totals = ex.company_totals(explorer_slice(labelled, cfg))
    if cfg.level == "countries":
        return ex.country_totals(totals)
    if cfg.level == "sectors":
        return ex.sector_totals(totals)
    return ex.merge_by_name(totals, cfg.name_length)


def leaderboard_from_labelled(labelled: DataFrame, cfg: ExplorerConfig = ExplorerConfig()) -> DataFrame:
    rows = ex.search_names(level_rows(labelled, cfg), cfg.pattern)
    return top_bottom(rows, cfg.nco)


def leaderboard(panel: DataFrame, sectors: DataFrame, countries: DataFrame,
                cfg: ExplorerConfig = ExplorerConfig()) -> DataFrame:
    """The full explorer query at the configured level (companies, countries or sectors)."""
    return leaderboard_from_labelled(ex.labelled_panel(panel, sectors, countries), cfg)


class Explorer:
    """Many explorer queries over one panel, labelled once.

    The labelled panel is checkpointed to the shared folder when the explorer
    is created; every request (choices, leaderboards at any level, chart and
    table views) starts from those stored rows instead of labelling again.
    """

    def __init__(self, panel: DataFrame, sectors: DataFrame, countries: DataFrame) -> None:
        self.labelled = checkpointed(ex.labelled_panel(panel, sectors, countries))

    def sectors(self) -> DataFrame:
        return ex.sector_domain(self.labelled)

    def countries(self) -> DataFrame:
        return ex.country_domain(self.labelled)

    def years(self, window_years: int = 20) -> DataFrame:
        return ex.year_bounds(self.labelled, window_years)

    def leaderboard(self, cfg: ExplorerConfig = ExplorerConfig()) -> DataFrame:
        return leaderboard_from_labelled(self.labelled, cfg)

    def chart(self, cfg: ExplorerConfig = ExplorerConfig()) -> DataFrame:
        """Bar-chart data of the leaderboard at the configured level."""
        return ex.chart_series(self.leaderboard(cfg))

    def table(self, cfg: ExplorerConfig = ExplorerConfig()) -> DataFrame:
        """Table view of the leaderboard at the configured level."""
        board = self.leaderboard(cfg)
        if cfg.level == "companies":
            return ex.report_table(board)
        return ex.group_report_table(board, {"countries": "country", "sectors": "sector"}[cfg.level])
