"""Peak company size over all trading days, with a rate from some days ago where a day has none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuepanel.config import BuildConfig
from valuepanel.operators.fx import attach_fx
from valuepanel.operators.securities import exclude_entities, valid_quotes
from valuepanel.session import checkpointed


def rates_held(rates: DataFrame, days: int) -> DataFrame:
    """For every currency and day the latest positive rate of the last ``days`` days, as ``usdconv`` with its own day ``rated``.

    Rates are few next to quotes.  Holding them first turns the search for the latest rate
    into a join on equal days, which no busy currency can slow down.
    """
    rated = F.col("datadate").alias("rated")
    held = rates.where("usdconv > 0").select("curcd", "usdconv", rated, F.explode(F.sequence("datadate", F.date_add("datadate", days))).alias("datadate"))
    return (held.groupBy("curcd", "datadate").agg(F.max(F.struct("rated", "usdconv")).alias("_last"))
            .select("curcd", "datadate", "_last.rated", "_last.usdconv"))


def daily_peak_caps(global_security: DataFrame, company: DataFrame, rates: DataFrame, cfg: BuildConfig = BuildConfig(),
                    days: int = 7) -> DataFrame:
    """Each global company's highest market cap over all days and over month ends, in billions of US dollars.

    ``daily_only`` marks companies that reach the minimum size between month ends only, so that
    the build leaves them out.  Quotes are summed up by company within each task, before the
    master is attached.
    """
    quotes = (global_security.where((F.col("tpci") == "0") & (F.col("qunit") == 1)
                                    & F.col("datadate").between(F.lit(cfg.window_start), F.lit(cfg.window_end)))
              .select("gvkey", "datadate", "monthend", F.col("curcdd").alias("curcd"), F.col("prccd").alias("prcc"),
                      F.col("ajexdi").alias("ajex"), F.col("trfd").alias("trf"), F.col("cshoc").alias("csho")))
    quotes = valid_quotes(exclude_entities(quotes, cfg.exclude_companies), cfg.floor)
    rated = attach_fx(quotes, checkpointed(rates_held(rates, days)), cfg.max_broadcast_rate_rows)
    cap = F.col("prcc") / F.col("usdconv") * F.col("csho") / F.lit(1e9)
    first = F.struct(cap.alias("cap"), (-F.unix_date("datadate")).alias("day"))
    peaks = rated.groupBy("gvkey").agg(F.max(first).alias("_peak"), F.max(F.when(F.col("monthend") == 1, cap)).alias("month_end_peak"),
                                       F.count_if(F.col("rated") < F.col("datadate")).alias("older_rates"))
    known = exclude_entities(company.select("gvkey", "conm", "loc"), (), cfg.exclude_countries)
    reached = F.col("_peak.cap") >= cfg.min_cap
    missed = F.coalesce(F.col("month_end_peak") < cfg.min_cap, F.lit(True))
    return peaks.join(known, "gvkey").select("gvkey", "conm", "loc", F.col("_peak.cap").alias("peak"),
                                             F.date_from_unix_date(-F.col("_peak.day")).alias("peak_date"), "month_end_peak",
                                             (reached & missed).alias("daily_only"), "older_rates")
