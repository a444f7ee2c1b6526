"""Value created against the market, per company-month, company-year and lifetime."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuepanel import schemas
from valuepanel.functions.columns import annualized_excess_return, guarded_sum
from valuepanel.operators.ranking import number_rows


def company_month_values(returns: DataFrame, market: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Excess return in discounted dollars for each company-month, with its cash decomposition.

    ``liva = (tsr - mkttsr) * mcbeg * delta`` and ``ler = ln(1 + tsr) - ln(1 + mkttsr)``.
    ``cf = (1 + tsr) * mcbeg - mcend`` is the implied net payout (negative for
    share issuance); ``livac`` and ``mcadj`` are it and the opening cap discounted.
    Company-months without a market return or discount factor drop.  The market holds one row per
    month of the study window (for each market that ``by`` tells apart), so it is broadcast.
    """
    mk = market.select(*by, "month", "mkttsr", "delta").where(F.col("mkttsr").isNotNull() & F.col("delta").isNotNull())
    df = returns.join(F.broadcast(mk), [*by, "month"], "inner")
    tsr, mkt, mcbeg, delta = F.col("tsr"), F.col("mkttsr"), F.col("mcbeg"), F.col("delta")
    cf = (1 + tsr) * mcbeg - F.col("mcend")
    return df.withColumns({
        "ler": F.log1p(tsr) - F.log1p(mkt),
        "liva": (tsr - mkt) * mcbeg * delta,
        "cf": cf,
        "livac": cf * delta,
        "mcadj": mcbeg * delta,
    })


VALUE_COLUMNS = ("gvkey", "iid", "month", "year", "conm", "loc", "gsubind", "prc", "mcbeg", "mcend", "tsr",
                 "usdtsr", "mkttsr", "delta", "ler", "liva", "cf", "livac", "mcadj")


def company_year(values: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Roll company-months up to the company-year panel.

    Sums of ``liva`` and ``ler``; ``mcbeg`` of the first and ``mcend``, name,
    country and industry of the last return month (NULLs kept); ``nmo`` months.
    The columns of ``by`` lead.
    """
    m = F.col("month")
    panel = values.groupBy(*by, "gvkey", "year").agg(
        *[F.max_by(c, m).alias(c) for c in ("conm", "loc", "gsubind") if c not in by],
        guarded_sum("liva").alias("liva"),
        guarded_sum("ler").alias("ler"),
        F.min_by("mcbeg", m).alias("mcbeg"),
        F.max_by("mcend", m).alias("mcend"),
        F.count(F.lit(1)).cast("bigint").alias("nmo"),
    )
    return panel.select(*by, *[F.col(f.name).cast(f.dataType) for f in schemas.PANEL.fields if f.name not in by])


def cash_decomposition(values: DataFrame) -> DataFrame:
    """Each company-year's value created (``liva``) split into cash and price.

    ``livac`` is the discounted net payout and ``livap`` the rest.  ``mcadj`` and
    ``mcadjend`` are the opening cap of the first and the closing cap of the last
    return month, each discounted by its own month's factor.
    """
    m = F.col("month")
    sums = values.groupBy("gvkey", "year").agg(
        guarded_sum("liva").alias("liva"),
        guarded_sum("livac").alias("livac"),
        F.min_by("mcadj", m).alias("mcadj"),
        F.max_by(F.col("mcend") * F.col("delta"), m).alias("mcadjend"),
    )
    return sums.select("gvkey", "year", "liva", "livac", (F.col("liva") - F.col("livac")).alias("livap"), "mcadj", "mcadjend")


LIFETIME_COLUMNS = ("gvkey", "conm", "loc", "gsubind", "liva", "ler", "mcbeg", "mcend", "begin", "end", "nmo",
                    "er", "cumliva", "rank")


def company_lifetime(panel: DataFrame) -> DataFrame:
    """One lifetime row per company, ranked by total value created.

    ``er`` annualises the summed log excess return over ``end - begin`` years
    (NULL for a single year).  ``rank`` numbers companies from 1 by ``liva``
    descending, ties by ``gvkey``; ``cumliva`` is the running total in rank order.
    """
    y = F.col("year")
    life = panel.groupBy("gvkey").agg(
        F.max_by("conm", y).alias("conm"),
        F.max_by("loc", y).alias("loc"),
        F.max_by("gsubind", y).alias("gsubind"),
        guarded_sum("liva").alias("liva"),
        guarded_sum("ler").alias("ler"),
        F.min_by("mcbeg", y).alias("mcbeg"),
        F.max_by("mcend", y).alias("mcend"),
        F.min(y).alias("begin"),
        F.max(y).alias("end"),
        F.sum("nmo").cast("bigint").alias("nmo"),
    ).withColumn("er", annualized_excess_return("ler", "begin", "end"))
    ranked = number_rows(life, [F.col("liva").desc_nulls_last(), F.col("gvkey").asc()],
                         position="rank", running="liva", running_name="cumliva")
    return ranked.select(*LIFETIME_COLUMNS)


def lifetime_leaders(lifetime: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest and ``k`` lowest companies by lifetime rank; Top wins when both."""
    n = lifetime.select(F.max("rank")).scalar()
    r = F.col("rank")
    return (lifetime.where((r <= k) | (r > F.coalesce(n, F.lit(0)) - k))
                    .select("gvkey", "conm", "loc", "liva", "er", "rank",
                            F.when(r <= k, F.lit("Top")).otherwise(F.lit("Bottom")).alias("side")))
