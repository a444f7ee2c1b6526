"""Quotes whose price or adjustment factor is probably wrong.

A wrong value shows as a jump that soon reverses.  A real gain or loss stays,
and an ordinary split changes price and factor together, so neither is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuepanel.functions.columns import month_key

ISSUE = ("feed", "gvkey", "iid")


def jumps_back(value: str, order, times: float = 3.0, longest: int = 3) -> Column:
    """Whether a row lies in a short run of rows far above, or far below, both its neighbours.

    The run has 1 to ``longest`` rows; each is at least ``times`` the values just before and
    just after the run, or at most that part of both.  ``order`` is a window specification.
    """
    def at(k: int) -> Column:
        return F.lag(value, -k).over(order) if k else F.col(value)

    found = F.lit(False)
    for length in range(1, longest + 1):
        for start in range(1 - length, 1):
            run = [at(k) for k in range(start, start + length)]
            before, after = at(start - 1), at(start + length)
            low, high = (F.least(*run), F.greatest(*run)) if length > 1 else (run[0], run[0])
            far = ((low >= times * F.greatest(before, after)) | (high * times <= F.least(before, after)))
            found = found | (before.isNotNull() & after.isNotNull() & far)
    return F.coalesce(found, F.lit(False))


def suspect_quotes(quotes: DataFrame, times: float = 3.0, longest: int = 3) -> DataFrame:
    """Suspect quotes of cleaned ``quotes`` with a positive ``usdconv``, and what is probably wrong.

    An issue's first quote of each month counts; months without a quote are bridged.
    ``v`` is the value of a share in US dollars with payouts reinvested.  ``cause`` is
    ``split factor`` if the factor itself jumps back, else ``price`` if the price does,
    else ``other``.

    The monthly choice combines map-side, and windows run within one issue, which has at
    most one row for each month of the study.
    """
    fields = ("datadate", "prcc", "ajex", "trf", "csho", "usdconv", "conm")
    monthly = (quotes.groupBy(*ISSUE, month_key("datadate").alias("_month")).agg(F.min(F.struct(*fields)).alias("_q"))
               .select(*ISSUE, *[f"_q.{c}" for c in fields]))
    order = Window.partitionBy(*ISSUE).orderBy("datadate")
    price = F.col("prcc") / F.col("usdconv")
    valued = monthly.withColumns({"_price": price, "v": F.col("prcc") * F.col("trf") / F.col("ajex") / F.col("usdconv")})
    marked = valued.withColumns({f"_{name}": jumps_back(name, order, times, longest) for name in ("v", "ajex", "_price")})
    cause = F.when(F.col("_ajex"), "split factor").when(F.col("__price"), "price").otherwise("other")
    return marked.where("_v").select(*ISSUE, "datadate", "conm", "prcc", "ajex", "trf", "v", cause.alias("cause"))
