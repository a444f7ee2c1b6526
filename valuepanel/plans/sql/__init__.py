"""Reference SQL for DuckDB, one statement per query, used to test the Spark jobs.

Each statement runs over the input tables registered as views under their
own names.  Build queries share the stages of ``build_chain.sql``; explorer
queries share ``explorer_chain.sql``; the file named after a query holds its
final ``SELECT``.
"""

from __future__ import annotations

from importlib import resources

BUILD_QUERIES = (
    "stage_inputs", "quotes_with_rates", "exclude_entities", "valid_quotes", "study_window", "usd_quotes",
    "peak_market_cap", "size_screen", "one_issue_per_month", "month_ordinals", "company_month_returns",
    "return_check", "market_table", "company_month_values", "build_panel", "zero_sum_check",
    "company_lifetime", "lifetime_leaders", "panel_cash_decomposition", "staged_text_round_trip",
    "panel_replication", "quote_attrition",
)
EXPLORER_QUERIES = (
    "labelled_panel", "slice_panel", "company_totals", "country_totals", "sector_totals", "merge_by_name",
    "search_names", "top_bottom", "leaderboard_companies", "leaderboard_countries", "leaderboard_sectors",
    "chart_series", "leaderboard_table", "sector_domain", "country_domain", "country_table", "sector_table",
)
FEED_EXPLORER_QUERIES = ("leaderboard_from_feeds",)
STANDALONE_QUERIES = (
    "extract_na_securities", "extract_global_securities", "extract_companies", "check_master_keys",
    "display_names", "usd_cross_rates", "year_bounds", "extract_panel_subset", "export_panel",
)


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The complete DuckDB statement that states what query ``name`` returns."""
    final = _text(name)
    if name == "exclusion_effect":
        default = _text("build_chain") + "\nSELECT * FROM lifetime_sums"
        excluded = "SELECT * FROM rated\n    WHERE"
        whole = default.replace(excluded, "SELECT * FROM rated\n    WHERE true OR", 1)
        return final.replace("DEFAULT_LIFETIME", default).replace("WHOLE_LIFETIME", whole)
    if name in BUILD_QUERIES:
        return _text("build_chain") + "\n" + final
    if name in EXPLORER_QUERIES:
        return "WITH\n" + _text("explorer_chain").replace("PANEL_SOURCE", "published_panel") + "\n" + final
    if name in FEED_EXPLORER_QUERIES:
        return (_text("build_chain") + ",\n" + _text("explorer_chain").replace("PANEL_SOURCE", "panel")
                + "\n" + final)
    if name in STANDALONE_QUERIES:
        return final
    raise KeyError(name)


def all_reference_sql() -> dict[str, str]:
    names = ("exclusion_effect",) + BUILD_QUERIES + EXPLORER_QUERIES + FEED_EXPLORER_QUERIES + STANDALONE_QUERIES
    return {n: reference_sql(n) for n in names}
