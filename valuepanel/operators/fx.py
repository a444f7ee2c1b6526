"""Exchange rates: cross rates to US dollars and their attachment to quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


USD = "USD"


def usd_cross_rates(fx: DataFrame) -> DataFrame:
    """Local currency units per US dollar for every currency and day.

    Rates are quoted against one base currency, so the cross rate is the
    currency's rate divided by the same day's USD rate.  A day without a USD row,
    a missing rate or a zero USD rate gives a NULL rate, not a dropped row.

    The USD side holds at most one row per calendar day, so broadcasting it is
    bounded by the length of the rate history, whatever the number of quotes.
    """
    usd = fx.where(F.col("tocurd") == USD).select("datadate", F.col("exratd").alias("_usd"))
    return (fx.join(F.broadcast(usd), "datadate", "left")
              .select(F.col("tocurd").alias("curcd"), "datadate",
                      F.try_divide(F.col("exratd"), F.col("_usd")).alias("usdconv")))


def attach_fx(quotes: DataFrame, rates: DataFrame, max_broadcast_rows: int = 5_000_000,
              rate_rows: int | None = None, how: str = "inner") -> DataFrame:
    """Join of quotes to the same-day rate of their currency (exact date, no fallback).

    Quotes without a rate drop, unless ``how`` is ``'left'``.

    The rate table grows with currencies times days, not with quotes, so it is
    broadcast after a row count; the quote scan then never shuffles.  A quote
    stream is heavily skewed on (currency, day) - every USD quote of a month end
    shares one key - which a shuffle join would put into a single task.
    Beyond ``max_broadcast_rows`` the join shuffles and adaptive execution
    splits the busy keys.  ``rate_rows`` passes a known row count (cross rates
    have one row per input rate) instead of counting ``rates``.
    """
    n = rates.count() if rate_rows is None else rate_rows
    side = F.broadcast(rates) if n <= max_broadcast_rows else rates
    return quotes.join(side, ["curcd", "datadate"], how)
