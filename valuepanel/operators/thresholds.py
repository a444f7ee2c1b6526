"""The same panel under many minimum company sizes, in one pass over the returns.

A company belongs to every minimum up to its peak market cap, so each return is
computed once and says for which minimums it holds.  A month may have quotes of
small companies only; under a higher minimum it is then not an observed month, and
a return across it holds there alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuepanel.functions.columns import guarded_sum
from valuepanel.operators.market import market_table
from valuepanel.operators.panel import company_month_values, company_year
from valuepanel.operators.returns import company_month_returns
from valuepanel.session import checkpointed

BY = ("min_cap",)


def returns_by_minimum(monthly: DataFrame, minimums: Sequence[float]) -> DataFrame:
    """Returns between company-months, with ``_from`` and ``_to``: the places of the minimums under which they hold.

    ``monthly`` has each company's ``peak``.  The observed months, each with the highest
    minimum that still sees it, are at most the months of the study and reach the driver.
    """
    ordered = sorted(set(minimums))
    level = sum((F.col("peak") >= F.lit(float(m))).cast("int") for m in ordered)
    leveled = monthly.withColumn("_to", level)
    months = sorted((r.month, r.top) for r in leveled.groupBy("month").agg(F.max("_to").alias("top")).collect())
    number = F.create_map(*[F.lit(x) for i, (month, _) in enumerate(months) for x in (month, i)]) if months else F.lit(None)
    tops = F.array(*[F.lit(top) for _, top in months]) if months else F.array(F.lit(0))
    numbered = leveled.withColumn("monthno", number[F.col("month")] if months else F.lit(0))
    returns = company_month_returns(numbered, bridged=True)
    between = F.slice(tops, F.col("prev_no") + 2, F.col("monthno") - F.col("prev_no") - 1)
    returns = returns.withColumn("_from", F.coalesce(F.array_max(between), F.lit(0)) + 1)
    return returns.where("_from <= _to").select("gvkey", "month", "year", "conm", "loc", "gsubind", "mcbeg", "mcend", "tsr", "usdtsr", "_from", "_to")


def panels_by_minimum(monthly: DataFrame, minimums: Sequence[float], base_year: int) -> DataFrame:
    """The company-year panel of every minimum, led by ``min_cap``.

    Returns are spread over their minimums only where they are summed: by month for the
    market and by company-year for the panel, both within the tasks that hold them.
    """
    ordered = F.array(*[F.lit(float(m)) for m in sorted(set(minimums))])
    stored = checkpointed(returns_by_minimum(monthly, minimums))
    spread = stored.withColumn("min_cap", F.explode(F.slice(ordered, F.col("_from"), F.col("_to") - F.col("_from") + 1)))
    market = market_table(spread, base_year, BY)
    return company_year(company_month_values(spread, market, BY), BY)


def lifetime_by_minimum(panels: DataFrame) -> DataFrame:
    """Each company's lifetime value under every minimum, with its latest name and country."""
    latest = F.max_by(F.struct("conm", "loc"), "year").alias("_latest")
    sums = panels.groupBy("min_cap", "gvkey").agg(latest, guarded_sum("liva").alias("liva"), guarded_sum("ler").alias("ler"),
                                                  F.sum("nmo").cast("bigint").alias("nmo"))
    return sums.select("min_cap", "gvkey", "_latest.conm", "_latest.loc", "liva", "ler", "nmo")
