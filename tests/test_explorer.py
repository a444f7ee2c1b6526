"""The explorer object answers the same as the one-shot jobs."""

from __future__ import annotations

from dataclasses import replace

from compare import normalized
from valuepanel.config import ExplorerConfig
from valuepanel.plans import jobs
from valuepanel.plans.leaderboard import Explorer
from valuepanel.sources.tables import Tables


def test_explorer_matches_jobs(spark, data_dir):
    root = str(data_dir / "sf0.01")
    t = Tables(spark, root)
    explorer = Explorer(t.published_panel, t.gics_sectors, t.country_codes)
    cfg = ExplorerConfig()
    pairs = [
        (explorer.leaderboard(cfg), jobs.leaderboard_companies(spark, root)),
        (explorer.leaderboard(replace(cfg, level="countries")), jobs.leaderboard_countries(spark, root)),
        (explorer.leaderboard(replace(cfg, level="sectors")), jobs.leaderboard_sectors(spark, root)),
        (explorer.chart(cfg), jobs.chart_series(spark, root)),
        (explorer.table(cfg), jobs.leaderboard_table(spark, root)),
        (explorer.table(replace(cfg, level="countries")), jobs.country_table(spark, root)),
        (explorer.table(replace(cfg, level="sectors")), jobs.sector_table(spark, root)),
        (explorer.sectors(), jobs.sector_domain(spark, root)),
        (explorer.countries(), jobs.country_domain(spark, root)),
    ]
    for got, want in pairs:
        assert got.columns == want.columns
        assert normalized(got.collect()) == normalized(want.collect())
