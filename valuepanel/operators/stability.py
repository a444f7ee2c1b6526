"""How sure a company's rank is, by redrawing the months of its history.

A redraw counts each month as often as it was drawn.  All redraws are one table of
months times redraws, so a batch of companies meets them in one matrix product.
Each task keeps only its own highest and lowest companies of every redraw.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuepanel.session import checkpointed

GAIN = 1e-9  # a redrawn value above this is a gain


def drawn_months(months: int, redraws: int, seed: int) -> np.ndarray:
    """How often each of ``months`` is drawn, with replacement, in each of ``redraws``."""
    rng = np.random.default_rng(seed)
    return rng.multinomial(months, np.full(months, 1 / max(months, 1)), size=redraws).T.astype(float)


def rank_stability(values: DataFrame, lifetime: DataFrame, k: int = 10, redraws: int = 2_000, seed: int = 1) -> DataFrame:
    """Each company's probability to be among the ``k`` highest, among the ``k`` lowest, and to gain at all.

    ``values`` are company-months and ``lifetime`` gives name, value and rank.  With 2,000 redraws a
    probability is within 0.04 of the true one in more than 999 of 1,000 cases.
    """
    months = sorted(r[0] for r in values.select("month").distinct().collect())  # the months of the study
    drawn = values.sparkSession.sparkContext.broadcast(drawn_months(len(months), redraws, seed))
    # sorted months, so that a company's sums add up in the same order however its rows lie
    rows = (values.groupBy("gvkey").agg(F.sort_array(F.collect_list(F.struct("month", "liva"))).alias("_m"))
            .select("gvkey", F.col("_m.month").alias("months"), F.col("_m.liva").alias("livas")))

    def redrawn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ends: list[pd.DataFrame] = []
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                part = batch.iloc[at:at + 1_000]
                own = np.zeros((len(part), len(months)))
                for i, (own_months, livas) in enumerate(zip(part["months"], part["livas"])):
                    own[i, np.searchsorted(months, own_months)] = livas
                sums = np.round(own @ drawn.value, 10)  # equal histories stay equal
                yield pd.DataFrame({"gvkey": part["gvkey"], "side": "gain", "redraw": -1, "value": (sums > GAIN).mean(axis=1)})
                ends.append(extremes(part["gvkey"].to_numpy(), sums))
                if len(ends) > 20:
                    ends = [narrowed(pd.concat(ends))]
        if ends:
            yield narrowed(pd.concat(ends))

    def extremes(keys: np.ndarray, sums: np.ndarray) -> pd.DataFrame:
        order = np.argsort(keys, kind="stable")
        keys, sums = keys[order], sums[order]  # ties go to the lower key on both sides
        found = []
        for side, value in (("top", -sums), ("bottom", sums)):
            first = np.argsort(value, axis=0, kind="stable")[:k]
            found.append(pd.DataFrame({"gvkey": keys[first].ravel(), "side": side, "redraw": np.tile(np.arange(redraws), len(first)),
                                       "value": np.take_along_axis(value, first, 0).ravel()}))
        return pd.concat(found)

    def narrowed(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.sort_values(["side", "redraw", "value", "gvkey"]).groupby(["side", "redraw"], sort=False).head(k)

    found = checkpointed(rows.mapInPandas(redrawn, "gvkey string, side string, redraw int, value double"))
    order = Window.partitionBy("side", "redraw").orderBy("value", "gvkey")
    ends = (found.where("side <> 'gain'").withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k)
            .groupBy("gvkey").agg(*[(F.count_if(F.col("side") == side) / redraws).alias(f"p_{side}") for side in ("top", "bottom")]))
    gain = found.where("side = 'gain'").select("gvkey", F.col("value").alias("p_gain"))
    none = F.lit(0.0)
    return (lifetime.join(gain, "gvkey", "left").join(ends, "gvkey", "left")
            .select("gvkey", "conm", "liva", "rank", F.coalesce("p_top", none).alias("p_top"),
                    F.coalesce("p_bottom", none).alias("p_bottom"), F.coalesce("p_gain", none).alias("p_gain")))
