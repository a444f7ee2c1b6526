"""Find credentials in texts through a trigram index, with DataFrame functions only.

Each rule's regular expression yields the trigrams that its matches must
contain.  An inverted index lists, for each trigram that any rule asks for, the
texts holding it; a rule's candidates are the texts on all lists of one of its
alternatives.  Only they are searched with the expression.  Rules that demand no
trigram search every text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuepanel.llm.trigram_query import mandatory_trigrams


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds matches from the left; those whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Assignments, cloud access keys and hexadecimal keys, then tokens with a vendor's own prefix.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _java(pattern: str) -> str:
    return pattern.replace(r"\x20", "[ ]")


def trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``trigram, key``: which texts contain each of ``trigrams``, in either case."""
    low = texts.select("key", F.lower("text").alias("_low"))
    held = F.array_compact(F.array(*[F.when(F.col("_low").contains(t), F.lit(t)) for t in trigrams]))
    return low.select("key", F.explode(held).alias("trigram"))


def candidates(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``key, rules``: the rules for whose trigrams each text is on all lists of some alternative."""
    asked = [(r.kind, i, t, len(one)) for r in rules for i, one in enumerate(mandatory_trigrams(r.pattern)) for t in sorted(one)]
    if not asked:
        return texts.select("key", F.array().cast("array<string>").alias("rules")).limit(0)
    terms = texts.sparkSession.createDataFrame(asked, "rule string, alternative int, trigram string, wanted int")
    postings = trigram_index(texts, sorted({a[2] for a in asked}))
    return (postings.join(F.broadcast(terms), "trigram")  # a few rows for each rule
            .groupBy("key", "rule", "alternative", "wanted").agg(F.count_distinct("trigram").alias("found"))
            .where("found = wanted").groupBy("key").agg(F.collect_set("rule").alias("rules")))


def _matches(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of a rule in a text, in characters: the text between matches tells where they start."""
    pattern = F.lit(_java(rule.pattern))
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, _java(rule.pattern), -1)
    sizes = F.arrays_zip(F.transform(between, F.length).alias("gap"), F.transform(whole, F.length).alias("size"),
                         F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), (start + x["size"]).alias("end"))
        keep = x["size"].isNotNull() & (x["value"] >= rule.least)
        return F.struct((start + F.coalesce(x["size"], F.lit(0))).alias("at"),
                        F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).cast(SPANS).alias("spans"))

    return F.aggregate(sizes, empty, step, lambda s: s["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``docs`` with ``secrets``: spans by start, then in the order of ``rules``.

    A span has ``start`` and ``end`` (exclusive) in characters, its ``kind`` and
    the rule's ``rank``.  Null and empty texts have none.  Repeated rows share a
    key in the index and are each searched.  Columns named ``key`` and ``rules``
    are kept as they are.
    """
    keyed = docs.withColumn("_text", F.coalesce("text", F.lit(""))).withColumn("_key", F.xxhash64("doc_id", "_text"))
    found = candidates(keyed.select(F.col("_key").alias("key"), F.col("_text").alias("text")), rules)
    found = found.select(F.col("key").alias("_key"), F.col("rules").alias("_rules"))
    none = F.array().cast(SPANS)
    spans = []
    for rank, rule in enumerate(rules):
        searched = F.array_contains("_rules", rule.kind) if mandatory_trigrams(rule.pattern) else F.col("_text").rlike(_java(rule.pattern))
        spans.append(F.when(searched, _matches(F.col("_text"), rule, rank)).otherwise(none))
    return (keyed.join(found, "_key", "left")
            .select(*[F.col(f"`{c}`") for c in docs.columns], F.array_sort(F.concat(*spans)).alias("secrets")))


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark`` and ``n_chars``, if there, counted anew.

    Overlapping secrets share one mark.  Texts without secrets stay as they are, null ones too.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] < state["at"], state["text"]).otherwise(F.concat(state["text"], gap, F.lit(mark))).alias("text"))

    clean = F.aggregate("secrets", start, step, lambda s: F.concat(s["text"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    found = find_secrets(docs, rules).withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return found.select(*[F.col(f"`{c}`") for c in docs.columns])


def secret_digest(docs: DataFrame, base: tuple[str, ...] = ("assign", "access", "hex")) -> DataFrame:
    """Counts of each base kind, a digest of their spans, and all spans as text, for each document."""

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_secrets(docs.select("doc_id", "text"))
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(written(F.filter("secrets", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))
