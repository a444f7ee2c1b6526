"""Column expressions shared by the operators.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_date(c: str | Column) -> Column:
    """A date from either a date value or a yyyymmdd number or string.

    A value cast to text gives ``yyyy-MM-dd`` for dates and ``yyyyMMdd`` for the
    numeric form; anything else becomes NULL rather than failing the job.
    """
    text = col(c).cast("string")
    return F.coalesce(
        F.try_to_date(text, "yyyyMMdd"),
        F.try_to_date(text, "yyyy-MM-dd"),
    )


def date_column(df: DataFrame, name: str) -> Column:
    """Column ``name`` of ``df`` as a date, converting only when it is not one already.

    Integers are read as yyyymmdd; text as yyyymmdd or yyyy-MM-dd; timestamps
    keep their day.
    """
    dtype = dict(df.dtypes)[name]
    c = F.col(name)
    if dtype == "date":
        return c
    if dtype in ("int", "bigint", "smallint"):
        return F.try_to_date(c.cast("string"), "yyyyMMdd")
    if dtype.startswith("timestamp"):
        return c.cast("date")
    return normalize_date(c)


def month_key(d: str | Column) -> Column:
    """The month of a date as the integer yyyymm."""
    d = col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def year_key(d: str | Column) -> Column:
    return F.year(col(d)).cast("int")


def industry_group(gsubind: str | Column) -> Column:
    """The 4-digit industry group of an 8-digit industry code (floor division)."""
    return F.floor(col(gsubind) / F.lit(10000)).cast("int")


def display_name(conm: str | Column, n: int = 30) -> Column:
    """Shortened display name: first character unchanged, characters 2..n lower-cased.

    Characters are code points; white space is kept.  A NULL name stays NULL.
    This is deliberately not ``initcap``: only the first character keeps its
    case, so ``ACME INC`` and ``Acme Inc`` both become ``Acme inc``.
    """
    c = col(conm)
    return F.concat(F.substring(c, 1, 1), F.lower(F.substring(c, 2, n - 1)))


def annualized_excess_return(ler: str | Column, begin: str | Column, end: str | Column) -> Column:
    """``exp(ler / (end - begin)) - 1``; NULL when the company has a single year."""
    return F.expm1(F.try_divide(col(ler), (col(end) - col(begin)).cast("double")))


def not_listed(c: str | Column, values: Iterable[str]) -> Column:
    """True unless the value is in ``values``; a NULL value is never listed."""
    values = list(values)
    if not values:
        return F.lit(True)
    return ~F.coalesce(col(c).isin(values), F.lit(False))


def present(c: str | Column) -> Column:
    """Non-NULL and, for floating-point columns, not NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def guarded_sum(c: str | Column) -> Column:
    """Sum that is NULL as soon as one input is NULL (missing values propagate)."""
    c = col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def guarded_max(c: str | Column) -> Column:
    """Maximum that is NULL as soon as one input is NULL."""
    c = col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.max(c))
