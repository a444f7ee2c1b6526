"""Global ordering without a single-partition window.

``number_rows`` gives every row its 1-based position in a total order and,
optionally, a running sum in that order.  Rows are range-partitioned on the
order, numbered within their partition, and shifted by the sizes of all
earlier partitions; only one row per partition reaches the offset window.
The numbered rows are checkpointed to the shared folder first, so the
partition sizes and the rows they shift come from the same stored data even
when tasks are retried.

``top_bottom`` keeps the best and worst rows by rank with ties, using two
distributed top-k cut-offs instead of ranking every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuepanel.session import checkpointed


def number_rows(df: DataFrame, order: Sequence[Column], position: str = "position",
                running: str | None = None, running_name: str = "running",
                partitions: int | None = None) -> DataFrame:
    """Add ``position`` (1, 2, ...) following ``order`` and, if given, the running sum of ``running``.

    ``order`` must be a total order (end it with a unique key) for positions to
    be reproducible.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    local_order = Window.partitionBy("_part").orderBy(*order)
    local = ranged.withColumn("_lpos", F.row_number().over(local_order))
    sizes = [F.count(F.lit(1)).alias("_n")]
    if running is not None:
        local = local.withColumn(
            "_lrun", F.sum(running).over(local_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        sizes.append(F.sum(running).alias("_s"))
    local = checkpointed(local)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = local.groupBy("_part").agg(*sizes)
    offset_cols = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")]
    if running is not None:
        offset_cols.append(F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias("_soff"))
    offsets = offsets.select("_part", *offset_cols)
    # One row per partition: bounded by the partition count.
    out = local.join(F.broadcast(offsets), "_part")
    out = out.withColumn(position, (F.col("_lpos") + F.col("_off")).cast("int"))
    if running is not None:
        out = out.withColumn(running_name, F.col("_lrun") + F.col("_soff"))
    return out.drop("_part", "_lpos", "_lrun", "_off", "_soff")


def top_bottom(df: DataFrame, nco: int, value: str = "liva", label: str = "tb") -> DataFrame:
    """Cut to the best and worst rows when there are more than ``nco``.

    Keeps rows whose rank by ``value`` ascending or descending is at most
    ``nco // 2``, with rank = 1 + number of rows strictly better, so ties are all
    kept.  ``label`` is ``'Top'`` for the descending end (a row at both ends is
    Top) and ``'Bottom'`` otherwise.  Rows with a NULL value get no rank and drop.
    With ``nco`` rows or fewer every row stays and the label is NULL.

    A rank at most k is the same as a value at least the k-th largest value, so
    only the two cut-offs are needed: each is a distributed top-k of at most
    ``nco // 2`` values.  The rows are stored first: sums of doubles can differ in
    the last digit from run to run, and a row must meet its own cut-off.
    """
    df = checkpointed(df)
    k = nco // 2
    v = F.col(value)
    values = df.select(value).where(v.isNotNull())
    n_rows = df.select(F.count(F.lit(1))).scalar()
    top_cut = values.orderBy(v.desc()).limit(k).select(F.min(value)).scalar()
    bottom_cut = values.orderBy(v.asc()).limit(k).select(F.max(value)).scalar()
    cut = n_rows > F.lit(nco)
    is_top = v >= top_cut
    is_bottom = v <= bottom_cut
    return (df.where(~cut | is_top | is_bottom)
              .withColumn(label, F.when(cut, F.when(is_top, F.lit("Top")).otherwise(F.lit("Bottom")))))
