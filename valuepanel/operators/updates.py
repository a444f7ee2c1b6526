"""Later deliveries of quotes: corrections, late quotes and withdrawals.

A quote is a feed, company, issue and date.  Of a quote's updates only the
latest counts, so applying the same deliveries again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuepanel.config import ExtractConfig
from valuepanel.operators.securities import FEED_RANK

QUOTE_KEY = ("feed", "gvkey", "iid", "datadate")
VALUES = ("ajex", "curcd", "prcc", "trf", "csho")


def latest_updates(updates: DataFrame) -> DataFrame:
    """The latest update of each quote: last delivered, then highest ``update_id``.

    Unknown feeds and actions are ignored.  The choice is an aggregate that combines
    map-side, so a quote with very many updates never fills a task.
    """
    known = updates.where(F.col("feed").isin(*FEED_RANK) & F.col("action").isin("put", "withdraw"))
    last = F.max(F.struct("delivered", "update_id", "action", *VALUES)).alias("_last")
    return known.groupBy(*QUOTE_KEY).agg(last).select(*QUOTE_KEY, "_last.action", *[f"_last.{c}" for c in VALUES])


def apply_updates(quotes: DataFrame, latest: DataFrame, extract: ExtractConfig = ExtractConfig()) -> DataFrame:
    """Harmonised quotes with their latest updates applied.

    Every update removes all rows of its quote.  A ``put`` adds one row instead, NULLs
    included, if it keeps the rules of the extract: a date in range and, in the North
    American feed, shares above zero.  Columns that updates lack are NULL in added rows.
    """
    kept = quotes.join(latest.select(*QUOTE_KEY), list(QUOTE_KEY), "left_anti").select(*quotes.columns)
    allowed = (F.col("datadate").between(F.lit(extract.start), F.lit(extract.end))
               & ((F.col("feed") != "na") | F.coalesce(F.col("csho") > 0, F.lit(False))))
    added = latest.where((F.col("action") == "put") & allowed).select(*QUOTE_KEY, *VALUES)
    return kept.unionByName(added, allowMissingColumns=True).select(*quotes.columns)
