"""Explorer operators over a finished company-year panel.

Explorer filters select finished values only; they never change the market the
values were measured against.  Two-level totals (companies, then countries or
sectors) stay two aggregates because a company's labels may change between
years and each company counts once, under its latest label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuepanel import schemas
from valuepanel.config import ALL
from valuepanel.functions.columns import display_name, guarded_sum, industry_group
from valuepanel.operators.ranking import number_rows

NOT_RECORDED = "Not recorded"
UNRECORDED_GROUP = 9999

# Industry groups whose label is fixed regardless of the lookup, because the
# industry classification moved them: 2540 is the former media group, 4040 the
# former real-estate group.
SECTOR_RECODES = {2540: "Media & Entertainment", 4040: "Real Estate"}


def one_label_per_code(countries: DataFrame) -> DataFrame:
    """Keep one label per country code, the greatest by code point, so joins never fan out."""
    return countries.groupBy("loc").agg(F.max("country").alias("country"))


def labelled_panel(panel: DataFrame, sectors: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct panel rows with industry group, sector and country labels.

    ``gics4d`` is the 4-digit group (9999 when the code is missing).  A missing
    code reads 'Not recorded'; groups 2540 and 4040 take their fixed labels;
    a group absent from the lookup keeps a NULL sector.  A missing or unknown
    country reads 'Not recorded'.  The lookups are small dimension tables that
    Catalyst broadcasts by their measured size.
    """
    base = panel.select(*schemas.PANEL_COLUMNS).distinct().withColumn("_g", industry_group("gsubind"))
    sec = sectors.select(F.col("gics4d").alias("_g"), F.col("sector").alias("_lookup_sector"))
    df = base.join(sec, "_g", "left").join(one_label_per_code(countries), "loc", "left")
    g = F.col("_g")
    sector = F.when(g.isNull(), F.lit(NOT_RECORDED))
    for code, label in SECTOR_RECODES.items():
        sector = sector.when(g == code, F.lit(label))
    sector = sector.otherwise(F.col("_lookup_sector"))
    return df.select(
        *schemas.PANEL_COLUMNS,
        F.coalesce(g, F.lit(UNRECORDED_GROUP)).cast("int").alias("gics4d"),
        sector.alias("sector"),
        F.coalesce(F.col("country"), F.lit(NOT_RECORDED)).alias("country"),
    )


LABELLED_COLUMNS = schemas.PANEL_COLUMNS + ("gics4d", "sector", "country")


def sector_domain(labelled: DataFrame) -> DataFrame:
    """Sectors a user can pick, ordered by the group code of each sector's last row.

    One row per sector label, so the ordering window is bounded by the lookup.
    """
    d = labelled.groupBy("sector").agg(F.max_by("gics4d", F.struct("gvkey", "year")).alias("gics4d"))
    order = Window.orderBy(F.col("gics4d").asc(), F.col("sector").asc_nulls_first())
    return d.select("sector", "gics4d", F.row_number().over(order).cast("int").alias("position"))


def country_domain(labelled: DataFrame) -> DataFrame:
    """Countries a user can pick, by total end-of-year market cap over all years, largest first.

    One row per country label, so the ordering window is bounded by the lookup.
    """
    d = labelled.groupBy("country").agg(F.sum("mcend").alias("mc"))
    order = Window.orderBy(F.col("mc").desc_nulls_last(), F.col("country").asc())
    return d.select("country", "mc", F.row_number().over(order).cast("int").alias("position"))


def year_bounds(panel: DataFrame, window_years: int = 20) -> DataFrame:
    """First and last panel year and the default start of the explorer window."""
    b = panel.agg(F.min("year").cast("int").alias("min_year"), F.max("year").cast("int").alias("max_year"))
    return b.withColumn("default_from", (F.col("max_year") - (window_years - 1)).cast("int"))


def slice_panel(labelled: DataFrame, first_year, last_year, sector: str = ALL, country: str = ALL) -> DataFrame:
    """Company-years in the inclusive year range, optionally of one sector and one country.

    Years may be ints or Columns (for a window relative to the panel's last
    year).  ``'All'`` skips a label filter, so no predicate is added for it.
    """
    y = F.col("year")
    df = labelled.where((y >= first_year) & (y <= last_year))
    if sector != ALL:
        df = df.where(F.col("sector") == sector)
    if country != ALL:
        df = df.where(F.col("country") == country)
    return df


def default_years(panel: DataFrame, window_years: int = 20):
    """The explorer's default year range as scalar-subquery columns: the last ``window_years``."""
    last = panel.select(F.max("year")).scalar()
    return last - (window_years - 1), last


def company_totals(sliced: DataFrame) -> DataFrame:
    """Per company: value created over the slice, first and last year, latest labels."""
    y = F.col("year")
    return sliced.groupBy("gvkey").agg(
        F.max_by("conm", y).alias("conm"),
        guarded_sum("liva").alias("liva"),
        F.min(y).cast("int").alias("first"),
        F.max(y).cast("int").alias("last"),
        F.max_by("country", y).alias("country"),
        F.max_by("sector", y).alias("sector"),
    )


def group_totals(totals: DataFrame, by: str) -> DataFrame:
    """Totals by each company's latest ``by`` label: value and number of companies."""
    return totals.groupBy(F.col(by).alias("name")).agg(
        guarded_sum("liva").alias("liva"), F.count(F.lit(1)).cast("bigint").alias("nco"))


def country_totals(totals: DataFrame) -> DataFrame:
    return group_totals(totals, "country")


def sector_totals(totals: DataFrame) -> DataFrame:
    return group_totals(totals, "sector")


def merge_by_name(totals: DataFrame, n: int = 30, by: tuple[str, ...] = ()) -> DataFrame:
    """Merge companies whose display names coincide.

    Value is summed; ``first`` comes from the lowest key and name, ``last``,
    country and sector from the highest key, so ``first`` may exceed ``last``.
    Companies without a name form one row with a NULL name.  Rows that differ
    in a column of ``by`` stay apart.
    """
    k = F.col("gvkey")
    return (totals.withColumn("name", display_name("conm", n))
                  .groupBy(*by, "name").agg(
                      F.max_by("conm", k).alias("conm"),
                      guarded_sum("liva").alias("liva"),
                      F.min_by("first", k).alias("first"),
                      F.max_by("last", k).alias("last"),
                      F.max_by("country", k).alias("country"),
                      F.max_by("sector", k).alias("sector")))


def search_names(df: DataFrame, pattern: str) -> DataFrame:
    """Rows whose ``name`` contains a match of the regular expression, ignoring case.

    Case folding covers all Unicode letters.  An empty pattern adds no filter; a
    NULL name never matches a non-empty pattern.
    """
    if not pattern:
        return df
    return df.where(F.col("name").rlike("(?iu)" + pattern))


def chart_series(ranked: DataFrame) -> DataFrame:
    """Bar-chart data: Top before Bottom (then unlabelled), each by value descending, ties by name."""
    tb_order = F.when(F.col("tb") == "Top", 0).when(F.col("tb") == "Bottom", 1).otherwise(2)
    numbered = number_rows(ranked.withColumn("_tb", tb_order),
                           [F.col("_tb").asc(), F.col("liva").desc_nulls_last(), F.col("name").asc_nulls_first()])
    return numbered.select("position", "tb", "name", "liva")


def report_table(ranked: DataFrame) -> DataFrame:
    """The company leaderboard as a table: one decimal, highest value first.

    Rounding (halves away from zero) is display only: positions follow the
    unrounded values.
    """
    numbered = number_rows(ranked, [F.col("liva").desc_nulls_last(), F.col("name").asc_nulls_first()])
    return numbered.select(
        "position", "name", F.round("liva", 1).alias("liva_b"), "country", "sector",
        F.col("first").cast("int").alias("from_year"), F.col("last").cast("int").alias("to_year"))


def group_report_table(ranked: DataFrame, label: str) -> DataFrame:
    """Country or sector leaderboard as a table: label, rounded value, company count."""
    numbered = number_rows(ranked, [F.col("liva").desc_nulls_last(), F.col("name").asc_nulls_first()])
    return numbered.select("position", F.col("name").alias(label), F.round("liva", 1).alias("liva_b"), "nco")
