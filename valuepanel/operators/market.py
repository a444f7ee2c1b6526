"""The market: capitalisation-weighted return, compounded index and discount factor.

The market is the cleaned sample itself.  Company-month returns are first
aggregated to one row per month (partial sums combine map-side); the running
index and the discount factor are windows over that month table, whose size
is bounded by the study window, never by the number of companies.

``by`` names columns that split the sample into markets of their own, such as the
headquarters country; each then has its own return, index and discount factor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuepanel.session import checkpointed


def market_return(returns: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per month: total opening cap, total dollar return and their ratio, NULL if the caps sum to zero."""
    m = returns.groupBy(*by, "month").agg(F.sum("mcbeg").alias("mcbeg"), F.sum("usdtsr").alias("usdtsr"))
    return m.withColumn("mkttsr", F.try_divide(F.col("usdtsr"), F.col("mcbeg")))


def market_table(returns: DataFrame, base_year: int, by: tuple[str, ...] = ()) -> DataFrame:
    """Market return, log index, index, cap index and discount factor for every month.

    ``index`` compounds from the first month, so its first value is
    ``1 + mkttsr``; a month without a market return leaves it as it was.  ``delta``
    rebases to December of ``base_year``.  Without a market return in that month the single market
    raises at once, so nothing is built on it; one of several markets gets a NULL ``delta``.
    """
    base_month = base_year * 100 + 12
    m = checkpointed(market_return(returns, by)).withColumn("lmkttsr", F.log1p("mkttsr"))
    if not by and m.where((F.col("month") == base_month) & F.col("mkttsr").isNotNull()).isEmpty():
        raise ValueError(f"December {base_year} has no market return: choose a base year inside the data")
    order = Window.partitionBy(*by).orderBy("month")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    m = m.withColumns({
        "lmktex": F.sum("lmkttsr").over(upto),
        "mcindex": F.try_divide(F.lead("mcbeg").over(order), F.first("mcbeg").over(whole)),
    })
    m = m.withColumn("index", F.exp("lmktex"))
    is_base = (F.col("month") == base_month) & F.col("mkttsr").isNotNull()
    m = m.withColumn("_base_index", F.max(F.when(is_base, F.col("index"))).over(whole))
    delta = F.try_divide(F.col("_base_index"), F.col("index"))
    return m.select(*by, "month", "mcbeg", "usdtsr", "mkttsr", "lmkttsr", "lmktex", "index", "mcindex",
                    delta.cast("double").alias("delta"))
