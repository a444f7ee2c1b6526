"""Stretches of time: the best months to hold a company, and how long labels lasted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuepanel.functions.columns import guarded_sum


def best_holding_period(values: DataFrame) -> DataFrame:
    """The run of return months in which each company gained most, and lost most, against the market.

    The value of a run is a difference of two running sums, so the best run that ends in a
    month begins after the lowest earlier sum.  One pass over each company's months finds
    both extremes; of equal runs the earliest end counts.
    """
    order = Window.partitionBy("gvkey").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = values.select("gvkey", "month", "conm", "liva", F.sum("liva").over(order).alias("_upto"))
    start = F.struct((F.col("_upto") - F.col("liva")).alias("before"), (-F.col("month")).alias("start"))
    runs = sums.withColumns({"_low": F.min(start).over(order), "_high": F.max(start).over(order)})

    def run(side: str):
        return F.struct((F.col("_upto") - F.col(f"{side}.before")).alias("value"), (-F.col(f"{side}.start")).alias("start"),
                        F.col("month").alias("end"))

    best = F.max_by(run("_low"), F.struct(run("_low")["value"], -F.col("month"))).alias("_best")
    worst = F.min_by(run("_high"), F.struct(run("_high")["value"], F.col("month"))).alias("_worst")
    found = runs.groupBy("gvkey").agg(F.max_by("conm", "month").alias("conm"), best, worst)
    return found.select("gvkey", "conm", *[F.col(f"_{side}.{field}").alias(f"{side}_{name}") for side in ("best", "worst")
                                           for field, name in (("value", "value"), ("start", "from"), ("end", "to"))])


def label_spans(labelled: DataFrame) -> DataFrame:
    """The longest runs of successive years in which a company kept its name, country and sector.

    A year without a row, or with another label, ends a run; NULL equals NULL.
    """
    labels = F.struct("conm", "country", "sector")
    order = Window.partitionBy("gvkey").orderBy("year")
    goes_on = F.lag(labels).over(order).eqNullSafe(labels) & (F.lag("year").over(order) == F.col("year") - 1)
    marked = labelled.withColumn("_starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    numbered = marked.withColumn("_span", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("gvkey", "_span")
            .agg(F.min("year").alias("from_year"), F.max("year").alias("to_year"), F.any_value("conm").alias("conm"),
                 F.any_value("country").alias("country"), F.any_value("sector").alias("sector"), guarded_sum("liva").alias("liva"))
            .drop("_span"))
