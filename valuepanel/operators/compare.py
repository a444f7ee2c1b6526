"""Comparisons of finished panels: built against published, and one build against another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuepanel.functions.columns import guarded_sum


def panel_replication(built: DataFrame, published: DataFrame) -> DataFrame:
    """Every company-year of either panel with both sides' values; exact copies of published rows count once.

    ``liva_diff`` and ``same_labels`` are NULL unless both panels hold the row.
    """
    amounts = ("liva", "ler", "mcbeg", "mcend", "nmo")
    labels = ("conm", "loc", "gsubind")
    keys = ["gvkey", "year"]

    def side(panel: DataFrame, name: str) -> DataFrame:
        return panel.select(*keys, *[F.col(c).alias(f"{name}_{c}") for c in amounts],
                            F.struct(*labels).alias(f"_{name}"))

    both = side(built, "built").join(side(published.select(*keys, *amounts, *labels).distinct(), "published"), keys, "full")
    matched = F.col("_built").isNotNull() & F.col("_published").isNotNull()
    status = (F.when(matched, "both").when(F.col("_built").isNotNull(), "built").otherwise("published"))
    same = F.lit(True)
    for c in labels:
        same = same & F.col(f"_built.{c}").eqNullSafe(F.col(f"_published.{c}"))
    return both.select(*keys, status.alias("status"), *[f"{name}_{c}" for c in amounts for name in ("built", "published")],
                       F.when(matched, F.col("built_liva") - F.col("published_liva")).alias("liva_diff"),
                       F.when(matched, same).alias("same_labels"))


def exclusion_effect(default: DataFrame, whole: DataFrame) -> DataFrame:
    """Each company's lifetime value in a panel with exclusions (``liva``) and in one without (``liva_all``).

    Name and country are those of the latest year in ``whole``, or in
    ``default`` for a company that only it holds.
    """

    def totals(panel: DataFrame, value: str, latest: str) -> DataFrame:
        return panel.groupBy("gvkey").agg(guarded_sum("liva").alias(value), F.max_by(F.struct("conm", "loc"), "year").alias(latest))

    both = totals(default, "liva", "_default").join(totals(whole, "liva_all", "_whole"), "gvkey", "full")
    labels = F.coalesce("_whole", "_default")
    return both.select("gvkey", labels["conm"].alias("conm"), labels["loc"].alias("loc"), "liva", "liva_all")


def panel_changes(stored: DataFrame, updated: DataFrame) -> DataFrame:
    """Every company-year of either panel: the updated values next to the stored ``old_`` ones.

    ``status`` is ``both``, ``new`` (only in the updated panel) or ``gone`` (only in the stored one).
    """
    keys = ["gvkey", "year"]
    old = stored.select(*keys, *[F.col(c).alias(f"old_{c}") for c in ("liva", "ler", "nmo")], F.lit(True).alias("_old"))
    both = updated.withColumn("_new", F.lit(True)).join(old, keys, "full")
    status = F.when(F.col("_old").isNull(), "new").when(F.col("_new").isNull(), "gone").otherwise("both")
    values = [c for c in updated.columns if c not in keys]
    return both.select(*keys, status.alias("status"), *values, "old_liva", "old_ler", "old_nmo")
