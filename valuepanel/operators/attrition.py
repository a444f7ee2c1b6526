"""What became of every extracted quote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuepanel.config import BuildConfig
from valuepanel.functions.columns import month_key, present
from valuepanel.operators.fx import attach_fx
from valuepanel.operators.securities import mark_listed

#: Fates in the order in which the build applies its rules.
FATES = ("no master", "no rate", "excluded", "invalid", "outside years", "small company", "other quote kept", "no return", "used")


def quote_attrition(quotes: DataFrame, attributes: DataFrame, rates: DataFrame, rate_rows: int,
                    monthly: DataFrame, returns: DataFrame, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """``feed, year, fate, quotes, companies`` over all extracted ``quotes``.

    ``attributes`` holds each company's master attributes by feed, ``monthly`` the
    build's chosen company-months and ``returns`` its returns.  Quotes are first
    counted by feed, company, month and the rules that look at single quotes.
    These counts combine map-side, so no busy company reaches a join with its
    raw quotes.
    """
    known = rates.select("curcd", "datadate", F.lit(True).alias("_rate"))
    priced = attach_fx(quotes, known, cfg.max_broadcast_rate_rows, rate_rows, how="left")
    above = [F.col(c) >= cfg.floor for c in ("prcc", "ajex", "trf")]
    valid = present("prcc") & present("ajex") & present("trf") & present("csho") & above[0] & above[1] & above[2]
    inside = F.col("datadate").between(F.lit(cfg.window_start), F.lit(cfg.window_end))
    own_fate = (F.when(F.col("_rate").isNull(), "no rate").when(~F.coalesce(valid, F.lit(False)), "invalid")
               .when(~inside, "outside years"))
    counts = (priced.select("feed", "gvkey", month_key("datadate").alias("month"), own_fate.alias("_own"))
              .groupBy("feed", "gvkey", "month", "_own").agg(F.count("*").alias("n")))

    master = F.when(F.col("feed") == "na", F.col("_na")).otherwise(F.col("_global"))
    chosen = monthly.select("gvkey", "month", F.col("feed").alias("_chosen"))
    returned = returns.select("gvkey", "month", F.lit(True).alias("_returned"))
    large = monthly.select("gvkey", F.lit(True).alias("_large")).distinct()
    df = (counts.join(attributes, "gvkey", "left").withColumn("_master", master)
          .join(large, "gvkey", "left").join(chosen, ["gvkey", "month"], "left").join(returned, ["gvkey", "month"], "left"))
    df = mark_listed(df, "gvkey", cfg.exclude_companies, "_company_listed")
    df = mark_listed(df.withColumn("_loc", F.col("_master.loc")), "_loc", cfg.exclude_countries, "_country_listed")
    listed = F.col("_company_listed") | F.col("_country_listed")
    lost = (F.when(F.col("_master").isNull(), "no master").when(F.col("_own") == "no rate", F.col("_own"))
            .when(listed, "excluded").when(F.col("_own").isNotNull(), F.col("_own")).when(F.col("_large").isNull(), "small company"))
    kept = F.when(lost.isNull() & (F.col("_chosen") == F.col("feed")), 1).otherwise(0)
    parts = F.array(F.struct(F.coalesce(lost, F.lit("other quote kept")).alias("fate"), (F.col("n") - kept).alias("n")),
                    F.struct(F.when(F.col("_returned"), "used").otherwise("no return").alias("fate"), kept.cast("long").alias("n")))
    fates = df.select("feed", "gvkey", F.floor(F.col("month") / 100).cast("int").alias("year"), F.inline(parts)).where("n > 0")
    return (fates.groupBy("feed", "year", "fate", "gvkey").agg(F.sum("n").alias("n"))
            .groupBy("feed", "year", "fate").agg(F.sum("n").alias("quotes"), F.count("*").alias("companies")))
