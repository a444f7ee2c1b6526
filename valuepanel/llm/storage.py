"""Intermediate tables kept as Parquet in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from valuepanel.session import new_output_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it back.

    Later steps read the stored rows, so a lost executor never changes values
    that other steps have already used, and each step reads only its columns.
    """
    path = new_output_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
