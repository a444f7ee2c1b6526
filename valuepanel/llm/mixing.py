"""Mix sources to target weights by pivotal rounding.

Every source gets a target number of words.  Its documents all start with the same
fractional number of copies, target over source size; the whole part is certain, and
the fractions are rounded together: two documents meet, words move at random from
one to the other until one of them has a whole number of copies, and the other goes
on to the next.  The expected copies of each document stay as they were, and the
words of the source stay in total.

Documents are dealt by a hash into small groups.  Each group leaves at most one
undecided document for each source, and these go up a tree of groups until one is
left for each source.  Only ids, sizes and fractions move; random numbers depend on
the document and the seed, so reruns and retried tasks agree.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuepanel.llm.storage import stored
from valuepanel.operators.ranking import number_rows

WORDS = r"[^\x20\x09-\x0D]+"
GROUP = 2_000  # documents that meet at the leaves of the tree, on average
FAN = 64  # groups that meet further up


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source, source_size, target`` for each source of ``sizes`` (``source, size``).

    Sources in order of their names, null last, weigh ``weights``, repeating.  They share
    ``total`` times all words; a target stops at ``most`` times its source's size, and
    the others share what is left over by weight until none is above.
    """
    sums = stored(sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size")), "source-sizes")
    place = number_rows(sums, [F.col("source").asc_nulls_last()])
    share = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    table = stored(place.select("source", "source_size", share.alias("_weight"),
                                (F.col("source_size") * F.lit(float(most))).alias("_most")), "source-weights")
    words = float(table.agg(F.sum("source_size")).first()[0] or 0) * total
    level, full = 0.0, -1
    while True:  # one small aggregate each time that more sources are full
        at = F.col("_weight") * F.lit(level) >= F.col("_most")
        held, open_weight, n = table.agg(F.sum(F.when(at, F.col("_most"))), F.sum(F.when(~at, F.col("_weight"))), F.count_if(at)).first()
        if n == full or not open_weight:
            break
        level, full = (words - (held or 0.0)) / open_weight, n
    return table.select("source", "source_size", F.least(F.col("_weight") * F.lit(level), F.col("_most")).alias("target"))


def settle(sizes: list[int], parts: list[float], chances: list[float]) -> tuple[list[int], int]:
    """Round the fractional copies ``parts`` of documents with positive ``sizes``, two at a time.

    Returns 0 or 1 for each, and the place of the one left undecided (its new fraction
    is in ``parts``), or -1.
    """
    whole = [0] * len(parts)
    open_ = -1
    for i, chance in enumerate(chances):
        if open_ < 0:
            open_ = i
            continue
        a, b = sizes[open_], sizes[i]
        p, q = parts[open_], parts[i]
        up, down = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)  # words that can move to the open one, and from it
        moved = up if chance * (up + down) < down else -down
        p, q = p + moved / a, q - moved / b
        left = []
        for k, x in ((open_, p), (i, q)):
            if x < 1e-9 or x > 1 - 1e-9:
                whole[k], parts[k] = round(x), 0.0
            else:
                parts[k] = x
                left.append(k)
        open_ = left[0] if left else -1
    return whole, open_


def settle_groups(rows: DataFrame, keys: list[str], last: bool) -> DataFrame:
    """Let the undecided rows of each group meet, source by source, largest first.

    What the ``last`` meeting leaves undecided is rounded to the nearest.
    """
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["source", "size", "_id"], ascending=[True, False, True], ignore_index=True, na_position="last")
        copies, parts = group["copies"].to_numpy(copy=True), group["_part"].to_numpy(copy=True)
        for places in group.groupby("source", dropna=False, sort=False).indices.values():
            share = parts[places].tolist()
            whole, open_ = settle(group["size"].to_numpy()[places].tolist(), share, group["_chance"].to_numpy()[places].tolist())
            if open_ >= 0 and last:
                whole[open_], share[open_] = int(share[open_] >= 0.5), 0.0
            copies[places] += whole
            parts[places] = [x if k == open_ else 0.0 for k, x in enumerate(share)]
        return group.assign(copies=copies, _part=parts)

    return rows.groupBy(*keys).applyInPandas(run, rows.schema)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5, most: float = 2.0,
                seed: int = 1) -> DataFrame:
    """How many copies of each document (``doc_id``, ``text``, ``source``) the mix takes.

    Returns ``doc_id, source, size, source_size, target, copies, taken`` for every row; ``size``
    counts words and ``taken`` is ``copies`` times it.  See :func:`source_targets` for the
    parameters.  A null text has no words; documents without words are never copied.  A null
    source is a source of its own.  Repeated rows are documents of their own; other columns
    are ignored.
    """
    sizes = stored(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                               F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size")), "document-sizes")
    targets = source_targets(sizes, weights, total, most)
    groups = max(1, -(-sizes.count() // GROUP))
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    share = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rows = sizes.alias("s").join(targets.alias("t"), same).select("doc_id", "s.source", "size", "source_size", "target", share.alias("_share"))
    copies = F.when(F.col("size") > 0, F.floor(F.col("_share") + 1e-9)).otherwise(0).cast("long")
    part = F.when(F.col("size") > 0, F.greatest(F.col("_share") - F.col("copies"), F.lit(0.0))).otherwise(0.0)
    rows = rows.withColumn("copies", copies).withColumn("_part", part).drop("_share")
    ident = F.xxhash64("doc_id", "source", "size", F.lit(seed))
    rows = rows.withColumn("_id", ident).withColumn("_group", F.pmod("_id", F.lit(groups)))
    result = ["doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")]
    done = [rows.where("_part <= 1e-9").select(*result)]
    rows, keys = rows.where("_part > 1e-9"), ["_group"]
    while True:
        chance = (F.pmod(F.xxhash64("_id", F.lit(len(done))), F.lit(1 << 40)) / F.lit(float(1 << 40))).alias("_chance")
        met = settle_groups(rows.select("*", chance), keys, last=groups == 1)
        met = stored(met.drop("_chance"), "mixed-documents")
        done.append(met.where("_part = 0").select(*result))
        if groups == 1:
            break
        groups = -(-groups // FAN)
        rows, keys = met.where("_part > 0").withColumn("_group", F.floor(F.col("_group") / FAN)), ["source", "_group"]
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out
