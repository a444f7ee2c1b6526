"""Command line: run a job over a folder of input tables.

    python -m valuepanel build --root /data/feeds --out /data/panel --base-year 2018
    python -m valuepanel build --root /data/feeds --out /data/panel --exclude-countries ZWE VEN --floor 0.05
    python -m valuepanel leaderboard --root /data/feeds --level countries --nco 30
    python -m valuepanel leaderboard --root /data/feeds --panel /data/panel
    python -m valuepanel stage --root /data/feeds --out /data/staged --format csv
    python -m valuepanel export --root /data/feeds --out /data/panel-csv

The same module runs under ``spark-submit``; the session comes from
``SparkSession.builder.getOrCreate()``, so cluster settings (including
``spark.checkpoint.dir``) come from the submit command.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import date

from valuepanel.config import ALL, BuildConfig, ExplorerConfig, ExtractConfig


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="valuepanel", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    def common(sp):
        sp.add_argument("--root", required=True, help="folder holding <table>.parquet inputs")
        sp.add_argument("--show", type=int, default=20, help="rows to print")

    b = sub.add_parser("build", help="build, check and write the company-year panel")
    common(b)
    b.add_argument("--out", required=True)
    b.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    b.add_argument("--first-year", type=int, default=BuildConfig.first_year)
    b.add_argument("--last-year", type=int, default=BuildConfig.last_year)
    b.add_argument("--base-year", type=int, default=BuildConfig.base_year)
    b.add_argument("--min-cap", type=float, default=BuildConfig.min_cap, help="smallest peak size, in billions of US dollars")
    b.add_argument("--floor", type=float, default=BuildConfig.floor, help="least price, split factor and return factor")
    b.add_argument("--exclude-companies", nargs="*", default=BuildConfig.exclude_companies, metavar="KEY",
                   help="company keys to leave out, instead of the standard list")
    b.add_argument("--exclude-countries", nargs="*", default=BuildConfig.exclude_countries, metavar="CODE",
                   help="headquarters countries to leave out, instead of the standard list")

    s = sub.add_parser("stage", help="extract and stage both quote feeds and the rates")
    common(s)
    s.add_argument("--out", required=True)
    s.add_argument("--format", choices=("parquet", "csv"), default="parquet")

    s.add_argument("--start", type=date.fromisoformat, default=ExtractConfig.start, help="first quote date, as 1998-12-01")
    s.add_argument("--end", type=date.fromisoformat, default=ExtractConfig.end, help="last quote date")

    lb = sub.add_parser("leaderboard", help="rank companies, countries or sectors of a panel")
    common(lb)
    lb.add_argument("--panel", help="a panel that the build command wrote; default: the published panel")
    lb.add_argument("--format", choices=("parquet", "csv"), default="parquet", help="format of --panel")
    lb.add_argument("--level", choices=("companies", "countries", "sectors"), default="companies")
    lb.add_argument("--first-year", type=int)
    lb.add_argument("--last-year", type=int)
    lb.add_argument("--country", default=ALL)
    lb.add_argument("--sector", default=ALL)
    lb.add_argument("--pattern", default="")
    lb.add_argument("--nco", type=int, default=20)

    e = sub.add_parser("export", help="copy the published panel to headed text")
    common(e)
    e.add_argument("--out", required=True)
    return p


def main(argv: Sequence[str] | None = None, spark=None):
    """Run one command; returns the resulting DataFrame after printing its first rows."""
    from pyspark.sql import SparkSession

    from valuepanel.plans import jobs
    from valuepanel.plans.leaderboard import leaderboard
    from valuepanel.sources.tables import Tables
    from valuepanel.sources.text import read_panel

    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"valuepanel-{args.command}").getOrCreate()
    if args.command == "build":
        cfg = BuildConfig(first_year=args.first_year, last_year=args.last_year, base_year=args.base_year,
                          min_cap=args.min_cap, floor=args.floor, exclude_companies=tuple(args.exclude_companies),
                          exclude_countries=tuple(args.exclude_countries))
        df = jobs.build_panel(spark, args.root, cfg, out_path=args.out, fmt=args.format)
    elif args.command == "stage":
        df = jobs.stage_inputs(spark, args.root, ExtractConfig(args.start, args.end), out_dir=args.out, fmt=args.format)
    elif args.command == "leaderboard":
        explorer = ExplorerConfig(first_year=args.first_year, last_year=args.last_year, country=args.country,
                                  sector=args.sector, pattern=args.pattern, nco=args.nco, level=args.level)
        tables = Tables(spark, args.root)
        if args.panel:
            panel = read_panel(spark, args.panel) if args.format == "csv" else spark.read.parquet(args.panel)
        else:
            panel = tables.published_panel
        df = leaderboard(panel, tables.gics_sectors, tables.country_codes, explorer)
    else:
        df = jobs.export_panel(spark, args.root, out_path=args.out)
    if args.show:
        df.show(args.show, truncate=False)
    return df


if __name__ == "__main__":
    main()
