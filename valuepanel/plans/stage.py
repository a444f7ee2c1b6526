"""Extract the build's inputs from the raw feeds and stage them.

Both quote feeds are filtered at the scan, each is joined to its own company
master, and the two staged feeds are written with the untouched rate table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuepanel import schemas
from valuepanel.config import ExtractConfig
from valuepanel.operators.checks import check_master_keys, require_empty
from valuepanel.operators.securities import attach_company, combine_feeds, harmonize_feed
from valuepanel.sources.extract import extract_companies, extract_fx, extract_global, extract_na
from valuepanel.sources.text import write_text


@dataclass(frozen=True)
class Extracted:
    """Build inputs before the master join: bare harmonised quotes, tagged masters, rates."""

    quotes: DataFrame
    masters: DataFrame
    fx: DataFrame


@dataclass(frozen=True)
class Staged:
    """Staged inputs: each feed with its native column names plus master attributes, and the rates."""

    na: DataFrame
    glob: DataFrame
    fx: DataFrame

    def quotes(self) -> DataFrame:
        """Both feeds harmonised to shared column names and tagged by feed."""
        return combine_feeds(harmonize_feed(self.na, "na"), harmonize_feed(self.glob, "global"))


def stage_inputs(na_security: DataFrame, global_security: DataFrame, na_company: DataFrame,
                 global_company: DataFrame, fx: DataFrame, cfg: ExtractConfig = ExtractConfig(),
                 check: bool = True) -> Staged:
    """Extract both feeds, check and attach their masters; fails on a repeated master key."""
    na_master = extract_companies(na_company)
    global_master = extract_companies(global_company)
    if check:
        require_empty(check_master_keys(na_master, global_master), "a company master holds a key twice")
    na = attach_company(extract_na(na_security, cfg), na_master).select(*schemas.STAGED_NA.fieldNames())
    glob = attach_company(extract_global(global_security, cfg), global_master).select(*schemas.STAGED_GLOBAL.fieldNames())
    return Staged(na=na, glob=glob, fx=extract_fx(fx))


def extract_inputs(na_security: DataFrame, global_security: DataFrame, na_company: DataFrame,
                   global_company: DataFrame, fx: DataFrame, cfg: ExtractConfig = ExtractConfig(),
                   check: bool = True) -> Extracted:
    """The same extracts as :func:`stage_inputs`, with the masters kept apart.

    The build attaches master attributes only after the quotes are reduced
    to one row per feed, company and month, so the quote stream is never
    shuffled by company key before it is combined.
    """
    na_master = extract_companies(na_company)
    global_master = extract_companies(global_company)
    if check:
        require_empty(check_master_keys(na_master, global_master), "a company master holds a key twice")
    quotes = combine_feeds(harmonize_feed(extract_na(na_security, cfg), "na", with_master=False),
                           harmonize_feed(extract_global(global_security, cfg), "global", with_master=False))
    masters = (na_master.select(F.lit("na").alias("feed"), "*")
               .unionByName(global_master.select(F.lit("global").alias("feed"), "*")))
    return Extracted(quotes=quotes, masters=masters, fx=extract_fx(fx))


def write_staged(staged: Staged, out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Write the three staged datasets under ``out_dir``; returns their paths.

    ``fmt`` is ``'parquet'`` or ``'csv'`` (headed, ``NA`` for missing values).
    """
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("na_security", "global_security", "fx")}
    for name, df in (("na_security", staged.na), ("global_security", staged.glob), ("fx", staged.fx)):
        if fmt == "csv":
            write_text(df, paths[name])
        else:
            df.write.parquet(paths[name])
    return paths
