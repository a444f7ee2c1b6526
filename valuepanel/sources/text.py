"""Delimited-text sources and sinks.

Files are read with a header, every column as text, and then cast by column
name against a fixed schema.  This keeps leading zeros in keys, lets columns
come in any order, and treats ``NA`` and empty cells as missing.  Writers emit a
header and ``NA`` for missing values, so a written file reads back unchanged,
but for the text ``NA`` itself.  Quotes within text are doubled, and text may hold
line breaks, so each file is read by one task.  ``multiline=False`` lets several
tasks share a file whose text is known to hold no line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuepanel import schemas
from valuepanel.functions.columns import normalize_date

NULL_TOKEN = "NA"


def _clean_header(name: str) -> str:
    return name.lstrip("﻿").strip()


def read_text_by_name(spark: SparkSession, path: str, schema: T.StructType, *, required: bool = True,
                      multiline: bool = True) -> DataFrame:
    """Read a headed CSV file or folder and bind its columns to ``schema`` by name.

    Columns of ``schema`` missing from the file raise when ``required``, else they
    come back NULL.  Extra file columns are ignored.  Numbers that do not parse
    become NULL; dates accept ``yyyy-MM-dd`` and ``yyyymmdd``.
    """
    raw = spark.read.csv(path, header=True, nullValue=NULL_TOKEN, inferSchema=False, multiLine=multiline, escape='"',
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    raw = raw.toDF(*[_clean_header(c) for c in raw.columns])
    present = set(raw.columns)
    out = []
    for f in schema.fields:
        if f.name not in present:
            if required:
                raise ValueError(f"column {f.name!r} missing from {path}")
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            out.append(normalize_date(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(F.col(f.name).alias(f.name))
        else:
            out.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return raw.select(*out)


def read_securities(spark: SparkSession, path: str, feed: str, *, multiline: bool = True) -> DataFrame:
    """Load a staged quote file of feed ``'na'`` or ``'global'`` with its native column names."""
    schema = {"na": schemas.STAGED_NA, "global": schemas.STAGED_GLOBAL}[feed]
    return read_text_by_name(spark, path, schema, multiline=multiline)


def read_fx(spark: SparkSession, path: str, *, multiline: bool = True) -> DataFrame:
    """Load daily exchange rates; the rate-type code stays text."""
    return read_text_by_name(spark, path, schemas.FX, required=False, multiline=multiline)


def read_panel(spark: SparkSession, path: str, *, multiline: bool = True) -> DataFrame:
    """Load a company-year panel written as text (or Parquet, by extension)."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select(*schemas.PANEL_COLUMNS)
    return read_text_by_name(spark, path, schemas.PANEL, multiline=multiline)


def read_lookup(spark: SparkSession, path: str, kind: str, *, multiline: bool = True) -> DataFrame:
    """Load the sector (``kind='sectors'``) or country (``kind='countries'``) labels."""
    schema = {"sectors": schemas.SECTORS, "countries": schemas.COUNTRIES}[kind]
    return read_text_by_name(spark, path, schema, multiline=multiline)


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headed CSV with ``NA`` for missing values; white space in text is kept."""
    (df.write.mode(mode)
       .option("header", True)
       .option("nullValue", NULL_TOKEN)
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))
