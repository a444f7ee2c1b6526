"""The company leaderboard for every range of years at once.

A company's value over a range is a difference of two running sums, and its labels are
those of its last year in the range.  So each company is read once and gives one row for
each range, instead of a pass over the panel for each range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuepanel.operators.explore import merge_by_name
from valuepanel.session import checkpointed

RANGE = ("from_year", "to_year")


def range_totals(labelled: DataFrame) -> DataFrame:
    """Per range of years and company: value created, first and last year, latest labels.

    A panel row ends all ranges up to the company's next year, and starts all ranges back to
    its last one; the panel's own first and last year bound both.
    """
    first, last = (labelled.select(end("year")).scalar() for end in (F.min, F.max))
    order = Window.partitionBy("gvkey").orderBy("year")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = labelled.select("gvkey", "year", "conm", "country", "sector", "liva")
    rows = rows.withColumns({"_sum": F.sum("liva").over(upto),
                             "_ends": F.coalesce(F.lead("year").over(order) - 1, last),
                             "_starts": F.coalesce(F.lag("year").over(order) + 1, first)})
    start = F.struct(F.col("_starts").alias("low"), F.col("year").alias("first"), (F.col("_sum") - F.col("liva")).alias("before"))
    rows = rows.withColumn("_all", F.collect_list(start).over(upto)).withColumn("_start", F.explode("_all"))
    rows = rows.withColumn("from_year", F.explode(F.sequence("_start.low", "_start.first")))
    return rows.select("from_year", F.explode(F.sequence("year", "_ends")).alias("to_year"), "gvkey", "conm",
                       (F.col("_sum") - F.col("_start.before")).alias("liva"), F.col("_start.first").alias("first"),
                       F.col("year").alias("last"), "country", "sector")


def leaderboard_all_ranges(labelled: DataFrame, nco: int = 20, name_length: int = 30) -> DataFrame:
    """The highest and lowest names of every range of years, ties included, as one leaderboard for each range.

    Both cut-offs of a range come from its ``nco // 2`` highest and lowest values, which each
    task narrows down first; a range with ``nco`` names or fewer keeps all, without a label.
    """
    names = checkpointed(merge_by_name(range_totals(labelled), name_length, RANGE))
    k = nco // 2
    valued = names.select(*RANGE, "liva").where("liva is not null")

    def cut(order, name: str, end) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*RANGE).orderBy(order))
        return valued.withColumn("_place", place).where(F.col("_place") <= k).groupBy(*RANGE).agg(end.alias(name))

    sizes = names.groupBy(*RANGE).agg((F.count("*") > nco).alias("_cut"))
    ends = sizes.join(cut(F.desc("liva"), "_top", F.min("liva")), list(RANGE), "left").join(cut(F.asc("liva"), "_bottom", F.max("liva")), list(RANGE), "left")
    # one row for each range: bounded by the square of the panel's years
    rows = names.join(F.broadcast(ends), list(RANGE))
    top, bottom = F.col("liva") >= F.col("_top"), F.col("liva") <= F.col("_bottom")
    label = F.when(F.col("_cut"), F.when(top, "Top").otherwise("Bottom"))
    return (rows.where(~F.col("_cut") | top | bottom)
            .select(*RANGE, "name", "conm", "liva", "first", "last", "country", "sector", label.alias("tb")))
