"""Quote preparation: staging, harmonising, cleaning, valuing and screening.

Every step is a narrow transformation of the quote scan except the peak-cap
aggregate and the per-company-month deduplication, both of which combine
map-side before they shuffle, so a company holding a large share of all
rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuepanel import schemas
from valuepanel.config import BuildConfig
from valuepanel.functions.columns import (
    date_column, guarded_max, month_key, not_listed, present, year_key,
)

FEED_RANK = {"na": 0, "global": 1}


def attach_company(sec: DataFrame, company: DataFrame) -> DataFrame:
    """Attach a feed's own company master; quotes without a master row drop.

    The master has one row per company.  Catalyst broadcasts it when its
    measured size is small; otherwise both sides shuffle on ``gvkey`` and
    adaptive execution splits the partitions of very busy companies.
    """
    return sec.join(company.select("gvkey", *schemas.MASTER_COLUMNS), "gvkey", "inner")


def harmonize_feed(staged: DataFrame, feed: str, with_master: bool = True) -> DataFrame:
    """Rename a feed's value columns to the shared names and tag its feed.

    The global feed has no supplied one-month return, so ``trt1m`` is NULL
    there.  ``with_master=False`` harmonises an extract that has no master
    attributes yet.
    """
    renames = schemas.FEED_RENAMES[feed]
    fields = [f for f in schemas.QUOTES.fields if with_master or f.name not in schemas.MASTER_COLUMNS]
    out = []
    for f in fields:
        source = next((k for k, v in renames.items() if v == f.name), f.name)
        if f.name == "feed":
            c = F.lit(feed)
        elif f.name == "datadate":
            c = date_column(staged, source)
        elif source not in staged.columns:
            c = F.lit(None)
        else:
            c = F.col(source)
        out.append(c.cast(f.dataType).alias(f.name))
    return staged.select(*out)


def combine_feeds(na: DataFrame, glob: DataFrame) -> DataFrame:
    """Bag union of both harmonised feeds by column name, North American rows first."""
    return na.unionByName(glob)


def company_attributes(masters: DataFrame) -> DataFrame:
    """One row per company key with each feed's master attributes as a struct (NULL if absent).

    ``masters`` is both masters tagged by ``feed``, each unique on ``gvkey``.
    """
    attrs = F.struct(*schemas.MASTER_COLUMNS)
    return masters.groupBy("gvkey").agg(
        *[F.max(F.when(F.col("feed") == feed, attrs)).alias(f"_{feed}") for feed in FEED_RANK])


def attach_feed_master(rows: DataFrame, attributes: DataFrame) -> DataFrame:
    """Attach to each row the master attributes of its own feed; rows without them drop.

    Joined on the company key alone, so rows already partitioned by company
    stay so.
    """
    df = rows.join(attributes, "gvkey", "inner")
    own = F.when(F.col("feed") == "na", F.col("_na")).otherwise(F.col("_global"))
    df = df.withColumn("_own", own).where(F.col("_own").isNotNull())
    return df.select(*rows.columns, *[F.col(f"_own.{c}").alias(c) for c in schemas.MASTER_COLUMNS])


def exclude_entities(quotes: DataFrame, companies=(), countries=()) -> DataFrame:
    """Drop quotes of listed company keys and headquarters countries.

    Each list is either values (a membership test in the scan) or, for long
    lists kept as tables, a one-column DataFrame, which is applied as an anti
    join, broadcast only if Spark finds the list small enough.  A NULL key or
    country is never excluded; comparison is exact.
    """
    columns = quotes.columns
    for column, listed in (("gvkey", companies), ("loc", countries)):
        if isinstance(listed, DataFrame):
            keys = listed.select(F.col(listed.columns[0]).alias(column)).where(F.col(column).isNotNull())
            quotes = quotes.join(keys, column, "left_anti")
        else:
            quotes = quotes.where(not_listed(column, listed))
    return quotes.select(*columns)


def mark_listed(rows: DataFrame, column: str, listed, flag: str) -> DataFrame:
    """Add the boolean ``flag``: whether ``column`` is in ``listed``, which is given as for :func:`exclude_entities`."""
    if not isinstance(listed, DataFrame):
        return rows.withColumn(flag, ~not_listed(column, listed))
    keys = listed.select(F.col(listed.columns[0]).alias(column)).distinct().withColumn(flag, F.lit(True))
    return rows.join(keys, column, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def valid_quotes(quotes: DataFrame, floor: float = 0.01) -> DataFrame:
    """Keep quotes with price, split and return factor, and shares all present (not NULL or
    NaN), and the first three at least ``floor`` in the quote currency."""
    ok = present("prcc") & present("ajex") & present("trf") & present("csho")
    return quotes.where(ok & (F.col("prcc") >= floor) & (F.col("ajex") >= floor) & (F.col("trf") >= floor))


def study_window(quotes: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Quotes from 1 December before ``first_year`` through 31 December of ``last_year``.

    The extra December only seeds the first return.
    """
    cfg = BuildConfig(first_year=first_year, last_year=last_year)
    return quotes.where(F.col("datadate").between(F.lit(cfg.window_start), F.lit(cfg.window_end)))


def usd_market_cap(quotes: DataFrame) -> DataFrame:
    """USD price, closing market cap in billions of USD, and the month and year keys."""
    prc = F.try_divide(F.col("prcc"), F.col("usdconv"))
    return quotes.withColumns({
        "prc": prc,
        "mcend": prc * F.col("csho") / F.lit(1e9),
        "month": month_key("datadate"),
        "year": year_key("datadate"),
    })


def usd_quotes(rated: DataFrame, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """Clean rated quotes by exclusions, validity floors and the study window; value in USD.

    Quotes without master attributes (no ``loc``) are cleaned by every rule
    but the country exclusion, which then applies once they are attached.
    """
    countries = cfg.exclude_countries if "loc" in rated.columns else ()
    df = exclude_entities(rated, cfg.exclude_companies, countries)
    df = valid_quotes(df, cfg.floor)
    df = study_window(df, cfg.first_year, cfg.last_year)
    return usd_market_cap(df).select(*[c for c in schemas.USD_COLUMNS if c in rated.columns or c in _VALUED])


_VALUED = ("prc", "mcend", "month", "year")


def peak_market_cap(quotes: DataFrame, attributes: DataFrame, exclude_countries=()) -> DataFrame:
    """Largest ``mcend`` per company over all its issues and feeds; NULL if any is missing.

    ``quotes`` are cleaned quotes without master attributes.  They are reduced to
    one row per feed and company before ``attributes`` (see
    :func:`company_attributes`) are attached and the country exclusion applies.
    """
    per_feed = quotes.groupBy("feed", "gvkey").agg(guarded_max("mcend").alias("mc"))
    kept = exclude_entities(attach_feed_master(per_feed, attributes), (), exclude_countries)
    return kept.groupBy("gvkey").agg(guarded_max("mc").alias("mc"))


def size_screen(quotes: DataFrame, attributes: DataFrame, min_cap: float = 0.1, exclude_countries=()) -> DataFrame:
    """All quotes of companies whose peak market cap is at least ``min_cap`` (inclusive), with their master attributes.

    The quotes meet one table, the attributes of the qualifying companies.  No
    step on the company key follows, so adaptive execution can split a busy
    company's partition.
    """
    qualifying = peak_market_cap(quotes, attributes, exclude_countries).where(F.col("mc") >= min_cap).select("gvkey")
    screened = attach_feed_master(quotes, attributes.join(qualifying, "gvkey", "left_semi"))
    return exclude_entities(screened, (), exclude_countries)


# Order that decides which quote represents a company-month: lowest issue key
# (text order), North American feed first, then the earliest date and the
# lowest values, so the choice never depends on row order.
_PICK_ORDER = ("iid", "_feed_rank", "datadate", "prcc", "ajex", "trf", "csho")


def _pick_struct(columns: list[str]):
    rest = [c for c in columns if c not in _PICK_ORDER]
    feed_rank = F.when(F.col("feed") == "na", F.lit(FEED_RANK["na"])).otherwise(F.lit(FEED_RANK["global"]))
    fields = [feed_rank.alias("_feed_rank") if c == "_feed_rank" else F.col(c) for c in _PICK_ORDER]
    return F.struct(*fields, *[F.col(c) for c in rest])


def pick_per_month(quotes: DataFrame, keys: tuple[str, ...] = ("gvkey",), with_peak: bool = False) -> DataFrame:
    """One quote per ``keys`` and month, chosen by the pick order.

    Written as an aggregate of ``min(struct(order..., row...))`` instead of a
    ``row_number`` window: the minimum combines map-side, so each task ships at
    most one row per key and month to the shuffle however many issues and days
    a company has.

    With ``with_peak`` the same pass returns the month's largest ``mcend`` and
    whether every row had one (``_mc_max``, ``_mc_complete``).  Inputs that are
    already picks carry these columns and are combined instead.
    """
    group = list(keys) + ["month"]
    carried = [c for c in quotes.columns if c not in group and c not in ("_mc_max", "_mc_complete")]
    aggs = [F.min(_pick_struct(carried)).alias("_pick")]
    if with_peak:
        if "_mc_max" in quotes.columns:
            aggs += [F.max("_mc_max").alias("_mc_max"), F.min("_mc_complete").alias("_mc_complete")]
        else:
            aggs += [F.max("mcend").alias("_mc_max"),
                     (F.count("mcend") == F.count(F.lit(1))).alias("_mc_complete")]
    df = quotes.groupBy(*group).agg(*aggs)
    out = [F.col(c) if c in group else F.col(f"_pick.{c}").alias(c)
           for c in quotes.columns if c not in ("_mc_max", "_mc_complete")]
    if with_peak:
        out += ["_mc_max", "_mc_complete"]
    return df.select(*out)


def one_issue_per_month(quotes: DataFrame, with_peak: bool = False) -> DataFrame:
    """One quote per company and month: the lowest ``iid``, NA feed before global."""
    return pick_per_month(quotes, ("gvkey",), with_peak)
