"""Data checks that guard the extract and the build.

Each check is a small aggregate returning its violations (or per-year
residuals); ``require_*`` wrappers run it and raise, collecting at most one
row per year or a handful of offending keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataCheckError(RuntimeError):
    """A build or extract invariant does not hold."""


def check_unique_key(df: DataFrame, key: str = "gvkey") -> DataFrame:
    """Keys that occur more than once, with their row counts (exact comparison)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("n")).where(F.col("n") > 1)


def check_master_keys(na_company: DataFrame, global_company: DataFrame) -> DataFrame:
    """Repeated company keys within each master, tagged by feed; empty when both are valid."""
    na = check_unique_key(na_company).select(F.lit("na").alias("feed"), "gvkey", "n")
    gl = check_unique_key(global_company).select(F.lit("global").alias("feed"), "gvkey", "n")
    return na.unionByName(gl)


def require_empty(violations: DataFrame, what: str, show: int = 5) -> None:
    rows = violations.limit(show).collect()
    if rows:
        raise DataCheckError(f"{what}: {[r.asDict() for r in rows]}")


def zero_sum_residuals(panel: DataFrame, abs_tol: float = 1e-10, rel_tol: float = 1e-12,
                       by: tuple[str, ...] = ()) -> DataFrame:
    """Per year, within each market that ``by`` tells apart: the sum of ``liva`` and whether it is zero within tolerance.

    The market is the sample, so value created against it sums to zero in
    every year.  Distributed sums add in any order, so the tolerance grows with
    the sum of absolute values; a NULL residual fails.
    """
    by_year = panel.groupBy(*by, "year").agg(
        F.when(F.count("liva") == F.count(F.lit(1)), F.sum("liva")).alias("residual"),
        F.sum(F.abs("liva")).alias("_abs"),
    )
    ok = F.coalesce(F.abs(F.col("residual")) <= F.lit(abs_tol) + F.lit(rel_tol) * F.col("_abs"), F.lit(False))
    return by_year.select(*by, F.col("year").cast("int"), F.col("residual").cast("double"), ok.alias("ok"))


def require_zero_sum(panel: DataFrame, abs_tol: float = 1e-10, rel_tol: float = 1e-12,
                     by: tuple[str, ...] = ()) -> DataFrame:
    """Run the zero-sum check and raise on any failure; only failed years reach the driver."""
    res = zero_sum_residuals(panel, abs_tol, rel_tol, by)
    bad = res.where(~F.col("ok")).limit(100).collect()
    if bad:
        raise DataCheckError(f"value does not sum to zero in years {[tuple(r)[:-1] for r in bad]}")
    return res


def unequal_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows that ``a`` and ``b`` (same columns) do not hold equally often, with ``surplus`` of ``a``."""
    both = a.withColumn("_n", F.lit(1)).unionByName(b.withColumn("_n", F.lit(-1)))
    return both.groupBy(*a.columns).agg(F.sum("_n").alias("surplus")).where("surplus <> 0")
