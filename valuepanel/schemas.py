"""Fixed schemas of the inputs, the staged feeds and the outputs.

Text files are read as text and cast by column name against these schemas, so
that company keys keep their leading zeros and column order does not matter.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, DT, B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw North American monthly feed.
NA_SECURITY = _schema(
    ("gvkey", S), ("iid", S), ("datadate", DT), ("ajexm", D), ("curcdm", S), ("prccm", D),
    ("trfm", D), ("trt1m", D), ("cshom", D), ("exchg", I), ("fic", S), ("primiss", S), ("tpci", S),
)

# Raw global daily feed.
GLOBAL_SECURITY = _schema(
    ("gvkey", S), ("iid", S), ("datadate", DT), ("ajexdi", D), ("curcdd", S), ("prccd", D),
    ("trfd", D), ("cshoc", D), ("exchg", I), ("fic", S), ("tpci", S), ("monthend", I), ("qunit", D),
)

COMPANY = _schema(("gvkey", S), ("conm", S), ("gsubind", I), ("loc", S), ("stko", I))

FX = _schema(("fromcurd", S), ("tocurd", S), ("datadate", DT), ("exratd", D), ("exrattpd", S))

# Columns kept by each feed's extract, in extract order.
NA_EXTRACT_COLUMNS = ("gvkey", "iid", "datadate", "ajexm", "curcdm", "prccm", "trfm", "trt1m", "cshom", "exchg", "fic")
GLOBAL_EXTRACT_COLUMNS = ("gvkey", "iid", "datadate", "ajexdi", "curcdd", "prccd", "trfd", "cshoc", "exchg", "fic")
MASTER_COLUMNS = ("conm", "gsubind", "loc", "stko")

# Staged feeds: the extract followed by the company master's attributes.
STAGED_NA = _schema(*[(f.name, f.dataType) for f in NA_SECURITY.fields if f.name in NA_EXTRACT_COLUMNS],
                    *[(f.name, f.dataType) for f in COMPANY.fields if f.name in MASTER_COLUMNS])
STAGED_GLOBAL = _schema(*[(f.name, f.dataType) for f in GLOBAL_SECURITY.fields if f.name in GLOBAL_EXTRACT_COLUMNS],
                        *[(f.name, f.dataType) for f in COMPANY.fields if f.name in MASTER_COLUMNS])

# Feed-specific names of the five harmonised value columns.
FEED_RENAMES = {
    "na": {"ajexm": "ajex", "curcdm": "curcd", "prccm": "prcc", "trfm": "trf", "cshom": "csho"},
    "global": {"ajexdi": "ajex", "curcdd": "curcd", "prccd": "prcc", "trfd": "trf", "cshoc": "csho"},
}

# Both feeds after renaming and union, tagged by feed.
QUOTES = _schema(
    ("feed", S), ("gvkey", S), ("iid", S), ("datadate", DT), ("ajex", D), ("curcd", S), ("prcc", D),
    ("trf", D), ("trt1m", D), ("csho", D), ("exchg", I), ("fic", S), ("conm", S), ("gsubind", I),
    ("loc", S), ("stko", I),
)
QUOTE_COLUMNS = tuple(QUOTES.fieldNames())
RATED_COLUMNS = QUOTE_COLUMNS + ("usdconv",)
USD_COLUMNS = RATED_COLUMNS + ("prc", "mcend", "month", "year")

# Company-year panel, the product of the build.
PANEL = _schema(
    ("gvkey", S), ("year", I), ("conm", S), ("loc", S), ("gsubind", I), ("liva", D), ("ler", D),
    ("mcbeg", D), ("mcend", D), ("nmo", L),
)
PANEL_COLUMNS = tuple(PANEL.fieldNames())

SECTORS = _schema(("gics4d", I), ("sector", S))
COUNTRIES = _schema(("loc", S), ("country", S))
