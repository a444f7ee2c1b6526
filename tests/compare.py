"""Compare a Spark result with a DuckDB result as multisets of rounded rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

INPUT_TABLES = ("na_security", "global_security", "na_company", "global_company", "fx_daily",
                "gics_sectors", "country_codes", "published_panel")


def duckdb_rows(sql: str, root: Path) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root / (t + '.parquet')}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        # Relative rounding, so values of very different magnitudes compare
        # alike; sums that cancel to rounding noise count as zero.
        if abs(v) < 1e-9:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        r = round(v, digits - 1 - mag)
        return r + 0.0
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if hasattr(v, "__int__") and not isinstance(v, str):
        return int(v)
    return v


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, root: Path, digits: int = 9) -> int:
    cols, expected = duckdb_rows(sql, root)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalized(got, digits), normalized(expected, digits)
    if a != b:
        missing = list((b - a).elements())[:5]
        extra = list((a - b).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected\nmissing: {missing}\nextra: {extra}")
    return len(got)
