"""Companies that probably stand under two keys, found by nearly equal names.

Names that differ by few edits share most of their three-letter parts.  Parts are
ordered by how rare they are in all names, and two names within the allowed edits
always share one of their few rarest parts.  So only names that meet at a rare part,
at nearly the same place and with nearly the same length, are compared in full.
Equal names are one row before any comparison, however many keys have them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuepanel.session import checkpointed

PART = 3  # letters of a part


def normalized_name(conm: str | Column) -> Column:
    """Lower case, without white space at the ends, and with each inner run of white space as one blank."""
    return F.trim(F.regexp_replace(F.lower(conm), r"(?U)\s+", " "))


def companies(na_company: DataFrame, global_company: DataFrame) -> DataFrame:
    """One row per key of both masters, the North American one first, with its normalised ``name``; empty names drop."""
    row = F.struct(F.col("_rank"), "conm", "loc")
    both = na_company.select("gvkey", "conm", "loc", F.lit(0).alias("_rank")).unionByName(
        global_company.select("gvkey", "conm", "loc", F.lit(1).alias("_rank")))
    one = both.groupBy("gvkey").agg(F.min(row).alias("_row")).select("gvkey", "_row.conm", "_row.loc")
    return one.withColumn("name", normalized_name("conm")).where("name <> ''")


def near_names(names: DataFrame, similarity: float) -> DataFrame:
    """Pairs of different ``name`` with at least this similarity, each pair in both directions, as ``name, other, similarity``.

    ``names`` holds each name once.  A pair's edits are at most ``1 - similarity`` of the longer
    name, and so at most ``(1 - similarity) / similarity`` of either.
    """
    size = F.length("name")
    edits = F.floor(size * F.lit((1 - similarity) / similarity) + F.lit(1e-9)).cast("int")
    sized = names.select("name", size.alias("size"), edits.alias("edits")).where("edits > 0")
    places = F.sequence(F.lit(1), F.greatest(F.col("size") - PART + 1, F.lit(1)))
    parts = F.transform(places, lambda p: F.struct(F.substring("name", p, F.lit(PART)).alias("part"), p.alias("place")))
    rows = sized.select("name", "size", "edits", F.explode(parts).alias("_p")).select("name", "size", "edits", "_p.*")
    common = rows.groupBy("part").agg(F.count("*").alias("uses"))
    ranked = (rows.join(common, "part").groupBy("name", "size", "edits")
              .agg(F.sort_array(F.collect_list(F.struct("uses", "part", "place"))).alias("_parts")))
    # an edit spoils at most PART parts, so one of the PART * edits + 1 rarest survives it
    rare = checkpointed(ranked.select("name", "size", "edits", F.explode(F.slice("_parts", F.lit(1), PART * F.col("edits") + 1)).alias("_p"))
                        .select("name", "size", "edits", "_p.part", "_p.place"))
    left = rare.withColumn("_size", F.explode(F.sequence(F.col("size"), F.col("size") + F.col("edits"))))
    right = rare.select("part", F.col("size").alias("_size"), F.col("name").alias("other"), F.col("place").alias("_place"), F.col("edits").alias("_edits"))
    met = (left.join(right, ["part", "_size"])
           .where((F.abs(F.col("place") - F.col("_place")) <= F.col("_edits"))
                  & ((F.col("size") < F.col("_size")) | (F.col("name") < F.col("other")))))
    most = F.floor(F.col("_size") * F.lit(1 - similarity) + F.lit(1e-9)).cast("int")
    pairs = met.select("name", "other", "_size", most.alias("_most")).distinct()
    apart = F.levenshtein("name", "other")
    found = pairs.withColumn("_apart", apart).where(F.col("_apart") <= F.col("_most"))
    value = (1 - F.col("_apart") / F.col("_size")).alias("similarity")
    found = checkpointed(found.select("name", "other", value))
    return found.unionByName(found.select(F.col("other").alias("name"), F.col("name").alias("other"), "similarity"))


def duplicate_companies(na_company: DataFrame, global_company: DataFrame, similarity: float = 0.9) -> DataFrame:
    """Each company with the company whose name is most like its own, if at least ``similarity``.

    ``similarity`` is one less the edits (of characters) over the longer name's length; equal
    ones go to the lowest key.  ``same_loc`` says whether both have the same country.
    """
    rows = checkpointed(companies(na_company, global_company))
    lowest = F.min(F.struct("gvkey", "conm", "loc"))
    names = rows.groupBy("name").agg(lowest.alias("_first"), F.count("*").alias("_keys"))
    # of an equal name the lowest key, or for that key the next one
    second = (rows.join(names.where("_keys > 1").select("name", F.col("_first.gvkey").alias("_lowest")), "name")
              .where(F.col("gvkey") > F.col("_lowest")).groupBy("name").agg(lowest.alias("_second")))
    equal = names.where("_keys > 1").join(second, "name").select("name", "_first", "_second")
    same = rows.join(equal, "name").select(*rows.columns, F.when(F.col("gvkey") == F.col("_first.gvkey"), F.col("_second")).otherwise(F.col("_first")).alias("_other"),
                                           F.lit(1.0).alias("similarity"))
    near = near_names(names.select("name"), similarity)
    other = near.join(names.select(F.col("name").alias("other"), F.col("_first").alias("_other")), "other")
    best = (other.groupBy("name").agg(F.min(F.struct((-F.col("similarity")).alias("_less"), "_other")).alias("_best"))
            .join(names.where("_keys = 1").select("name"), "name", "left_semi"))
    alike = rows.join(best, "name").select(*rows.columns, F.col("_best._other").alias("_other"), (-F.col("_best._less")).alias("similarity"))
    same_loc = F.coalesce(F.col("loc") == F.col("_other.loc"), F.lit(False))
    return same.unionByName(alike).select("gvkey", "conm", F.col("_other.gvkey").alias("other_gvkey"), F.col("_other.conm").alias("other_conm"),
                                          "similarity", same_loc.alias("same_loc"))
