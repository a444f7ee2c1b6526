"""Monthly total shareholder returns per company.

The input has one row per company and month.  Returns are formed between
consecutive observed months of the same issue; "consecutive" counts only months
that occur somewhere in the sample, so a month missing for everyone is bridged
while a company's own gap, or a change of issue, loses that return.

``by`` names columns that split the sample into markets of their own, such as the
headquarters country; each then has its own observed months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def month_ordinals(monthly: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Number the observed months from 0 in calendar order.

    The distinct months are aggregated first (map-side), so the numbering
    window sees one row per month - at most the length of the study window in
    months, however many quotes there are.
    """
    months = monthly.select(*by, "month").distinct()
    order = Window.partitionBy(*by).orderBy("month")
    return months.select(*by, "month", (F.row_number().over(order) - 1).cast("int").alias("monthno"))


def attach_month_ordinal(monthly: DataFrame, ordinals: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Inner join to the month numbering; the numbering is bounded by the study window."""
    return monthly.join(F.broadcast(ordinals), [*by, "month"], "inner")


def company_month_returns(monthly: DataFrame, by: tuple[str, ...] = (), bridged: bool = False) -> DataFrame:
    """USD total return and opening market cap between consecutive months of one issue.

    ``v = prc * trf / ajex`` adjusts for splits and reinvested payouts;
    ``tsr = v / previous v - 1``; ``mcbeg`` is the previous row's ``mcend``.
    Rows whose ``tsr`` or ``mcbeg`` is NULL drop; a zero opening cap stays.
    The same two rows also give ``local_tsr``, the return in the quote currency.

    The window is partitioned by company alone and ordered by issue, then
    month; a lagged row counts only when it belongs to the same issue.  This
    equals a window per company and issue, and its partitioning by company
    can serve later steps by company.  Each company holds at most one row per
    month.

    ``bridged`` keeps returns across missing months too, with the earlier month's number
    as ``prev_no``.
    """
    issue = Window.partitionBy(*by, "gvkey").orderBy("iid", "month")
    same_issue = F.lag("iid").over(issue) == F.col("iid")
    v = F.try_divide(F.col("prc") * F.col("trf"), F.col("ajex"))
    w = F.try_divide(F.col("prcc") * F.col("trf"), F.col("ajex"))
    df = monthly.withColumns({"_v": v, "_w": w})
    df = df.withColumns({
        "_prev_no": F.when(same_issue, F.lag("monthno").over(issue)),
        "mcbeg": F.lag("mcend").over(issue),
        "_prev_v": F.lag("_v").over(issue),
        "_prev_w": F.lag("_w").over(issue),
    })
    df = df.withColumns({
        "tsr": F.try_divide(F.col("_v"), F.col("_prev_v")) - 1,
        "local_tsr": F.try_divide(F.col("_w"), F.col("_prev_w")) - 1,
    })
    follows = F.col("_prev_no").isNotNull() if bridged else F.col("monthno") == F.col("_prev_no") + 1
    df = df.where(follows & F.col("tsr").isNotNull() & F.col("mcbeg").isNotNull())
    df = df.withColumnRenamed("_prev_no", "prev_no") if bridged else df.drop("_prev_no")
    return df.withColumn("usdtsr", F.col("tsr") * F.col("mcbeg")).drop("_v", "_w", "_prev_v", "_prev_w")


RETURN_COLUMNS = ("gvkey", "iid", "month", "year", "conm", "loc", "gsubind", "prc", "mcbeg", "mcend", "tsr", "usdtsr")
