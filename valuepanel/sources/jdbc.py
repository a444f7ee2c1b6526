"""Partitioned reads from a relational source.

The raw feeds usually live in a database.  ``read_jdbc`` splits the scan into
ranges of a numeric or date column so that executors read in parallel; the
extract filters of :mod:`valuepanel.sources.extract` are then pushed into each
range query by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None, *,
              partition_column: str | None = None, lower_bound: str | int | None = None,
              upper_bound: str | int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` over JDBC, in ``num_partitions`` parallel ranges when a column is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                        .option("lowerBound", str(lower_bound))
                        .option("upperBound", str(upper_bound))
                        .option("numPartitions", num_partitions))
    return reader.load()
