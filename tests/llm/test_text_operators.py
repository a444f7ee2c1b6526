"""Operators on texts against brute force, exact round trips and odd rows."""

from __future__ import annotations

import bisect
import itertools
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_poor, drop_toxic, pack_sequences, run
from valuepanel.llm import toxicity
from valuepanel.llm.byte_pairs import decode, encode, parts_of, read_ranks
from valuepanel.llm.near_copies import near_copies, overlap, signatures, without_copies
from valuepanel.llm.packing import WordIds, pack_documents, plan_packing
from valuepanel.llm.quality import score_quality
from valuepanel.llm.secrets import find_secrets, redact
from valuepanel.llm.toxicity import CLEAN, WORD, Rows, ToxicWords, features, marginals, score_toxicity

#: Odd texts: null, empty, blank, other scripts, repeated, one very long word, and a credential made up for the test.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "naïve Übung 東京 🙂  two  spaces\r\n"), (4, "naïve Übung 東京 🙂  two  spaces\r\n"),
       (None, "no id"), (7, "ab" * 400), (8, 'token: "abcdefghij0123456789" and more')]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*r, "x") for r in ODD], "doc_id long, text string, key string")


@pytest.fixture(scope="module")
def tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_packing_has_no_gaps_and_keeps_ids(odd, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/word_bpe_49k.json"
    rows = pack_documents(odd, path, capacity=64, with_ids=True).orderBy("sequence_id", "offset").collect()
    ends: dict[int, int] = {}
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    whole = Tokenizer.from_file(path)
    for doc_id, text in ODD[:4]:
        pieces = sorted((r.piece, r.ids) for r in rows if r.doc_id == doc_id)
        found = [i for _, ids in pieces for i in ids]
        wanted = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        assert found == wanted * (len(found) // len(wanted))


@pytest.mark.parametrize("lengths,most", [
    ([2049, 2047] * 1_000, 1_000), ([1364, 1365, 1366] * 999, 999),
    (np.random.default_rng(1).integers(1, 4097, 20_000).tolist(), None), (np.random.default_rng(2).integers(1300, 1431, 20_000).tolist(), None)])
def test_packing_needs_no_more_sequences_than_best_fit(lengths, most):
    rooms: list[int] = []  # of open sequences, ascending
    sequences = 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(rooms, length)
        if at == len(rooms):
            sequences, room = sequences + 1, 4096
        else:
            room = rooms.pop(at)
        bisect.insort(rooms, room - length)
    plan = plan_packing(Counter(lengths))
    assert plan.sequences <= (most or sequences) and plan.count.sum() == len(lengths)


def test_words_have_the_ids_that_the_tokenizer_gives(tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/word_bpe_49k.json"
    memo, whole = WordIds(path), Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    for word in ["Word,", "word", "WORD'S", "don't''s", "İzmir", "ΌΣΟΣ,", "x²½3", "Straße.", "e\u0301a", "a\xa0b", "a\x1cb", "'ll'LL", "<|endoftext|>", "", "ﬁ-ŉ", "\xad"]:
        assert np.frombuffer(memo.texts([word])[0], "<u4").tolist() == whole.encode(word, add_special_tokens=False).ids, word


def test_frequent_words_are_learned_once(tokenizers, monkeypatch):
    memo, learned = WordIds(f"{tokenizers}/word_bpe_49k.json", limit=20), Counter()
    learn = memo.learn
    monkeypatch.setattr(memo, "learn", lambda words: (learned.update(words), learn(words)))
    for i in range(5):
        texts = ["the old house\nthe " + " ".join(f"w{i}x{j}" for j in range(30)), "", "house"]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in memo.texts(texts)] == [memo.encode(text).tolist() for text in texts]
    assert learned["the"] == learned["old"] == learned["house"] == 1 and len(memo) < 100


def test_last_stage_returns_token_ids(spark, odd, tokenizers):
    rows = pack_sequences(spark, odd, "").collect()
    assert len(rows) >= len(ODD) and all(len(r.ids) == r.length for r in rows)


@pytest.mark.parametrize("travelling", [0, 1_000])
def test_byte_pairs_match_the_library_and_decode(spark, tokenizers, travelling):
    import tiktoken

    blanks = ["a  b", "a   b \n  c\n d\t e", " x\x1c y \x85z\u2003 w", "  ", "it's 's aaa ababab banana banana", "x" * 199 + " " + "é" * 101]
    texts = [*(t for _, t in ODD), *blanks]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")

    ranks = read_ranks(f"{tokenizers}/byte_bpe_multi_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    found = sorted((np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in decode(encode(docs, ranks, travelling), ranks).collect())
    assert found == sorted((library.encode_ordinary(t or ""), (t or "").encode()) for t in texts)


@pytest.mark.parametrize("travelling", [0, 1_000])
def test_byte_pairs_of_a_small_vocabulary(spark, travelling):
    """Every byte and a few pieces; ``aba`` is ``ab`` and ``a`` as well as ``a`` and ``ba``."""
    ranks = {piece: rank for rank, piece in enumerate([*(bytes((b,)) for b in range(256)), b"ab", b"ba", b"aba", b" c"])}
    docs = spark.createDataFrame([(1, "ababa c"), (2, "baab c"), (3, None), (4, "ababa c")], "doc_id long, text string")
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encode(docs, ranks, travelling).collect()}
    assert found == {1: [256, 258, 259], 2: [257, 256, 259], 3: [], 4: [256, 258, 259]}


def test_plans_of_byte_pairs_are_short(spark):
    """Spark's driver keeps the text of each plan that has run."""
    ranks = {bytes((b,)): b for b in range(256)} | {bytes((a, b)): 256 * (a + 1) + b for a in range(97, 123) for b in range(97, 123)}
    docs = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert len(encode(docs, ranks)._jdf.queryExecution().toString()) < 100_000


def test_parts_of_texts_begin_at_spaces_before_words():
    texts = ["", " ", "  a b", "a \n b  c ", "a\u2003b \x1c d", "a b a", " a"]
    parts, at, places = parts_of(pa.array(texts))
    found = [[parts[i] for i in own] for own in np.split(at, np.cumsum(places)[:-1])]
    assert found == [re.split(r"(?= \S)", text) for text in texts]


def test_byte_pairs_of_an_empty_table(odd, tokenizers):
    assert encode(odd.limit(0), read_ranks(f"{tokenizers}/byte_bpe_multi_50k.tiktoken")).count() == 0


def test_secrets_match_a_plain_search(odd):
    rows = {r.doc_id: r.secrets for r in find_secrets(odd).collect()}
    text = dict(ODD)[8]
    match = re.search(r'token: "[a-z0-9]+', text)
    assert (rows[8][0].kind, rows[8][0].start, rows[8][0].end) == ("assign", *match.span())
    assert not rows[1] and not rows[4]
    clean = {r.doc_id: r.text for r in redact(odd).collect()}
    assert clean[8] == '[secret]" and more' and clean[1] is None and clean[7] == "[secret]"  # all hexadecimal digits


def test_signatures_estimate_weighted_similarity():
    a = np.repeat(np.arange(1, 300, dtype=np.uint64), 3)
    b = np.sort(np.concatenate([a[:700], np.arange(1000, 1100, dtype=np.uint64)]))
    x, y = signatures([a, b], 4000)
    assert abs((x == y).mean() - overlap(a, b)) < 0.04


def test_near_copies_are_grouped(spark, odd):
    words = [f"w{i}" for i in range(200)]
    texts = [(20 + i, " ".join([*words[:i], "other", *words[i + 1:]])) for i in range(0, 60, 3)]
    docs = odd.select("doc_id", "text").unionByName(spark.createDataFrame([*texts, (99, " ".join(words[::-1]))], "doc_id long, text string"))
    rows = near_copies(docs).collect()
    assert {r.component_id for r in rows if r.doc_id and 20 <= r.doc_id < 99} == {20}
    assert all(r.kept for r in rows if r.doc_id is None or r.doc_id < 20 or r.doc_id == 99)
    left = sorted(r.doc_id for r in without_copies(docs).collect() if r.doc_id)
    assert left == [1, 2, 3, 4, 7, 8, 20, 99]


def test_copies_are_found_among_texts_of_one_template(spark):
    template = " ".join(f"form{i}" for i in range(150))
    rows = [(2 * pair + i, " ".join([template, *(f"case{pair}x{k}" for k in range(7)), *(f"own{pair}x{i}x{k}" for k in range(18))]))
            for pair in range(1000) for i in (0, 1)]  # 0.81 alike in a pair, 0.74 otherwise
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_classifiers_separate_held_out_texts(spark, odd):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):  # texts made up for the test: every fourth holds a marked word and shouts
        words = [f"a{w}" for w in rng.integers(0, 50, 40)]
        rows.append((i, " ".join([*words, "vilest", *words]).upper() if i % 4 == 0 else " ".join(words), int(i % 4 == 0)))
    made = spark.createDataFrame(rows, "doc_id long, text string, bad int")
    labels = made.select("doc_id", F.col("bad").alias("toxic"), (1 - F.col("bad")).alias("quality"))
    toxic = {r.doc_id: r.toxicity.score for r in score_toxicity(made, labels, "doc_id % 5 <> 0").collect()}
    good = {r.doc_id: r.quality_score for r in score_quality(made, labels, "doc_id % 5 <> 0").collect()}
    held = [r for r in rows if r[0] % 5 == 0]
    assert all((toxic[i] >= 0.5) == bool(bad) and (good[i] < 0.3) == bool(bad) for i, _, bad in held)
    none = labels.limit(0)
    assert score_toxicity(odd, none).count() == score_quality(odd, none).count() == len(ODD)
    assert score_toxicity(odd.limit(0), none).count() == score_quality(odd.limit(0), none).count() == 0


def hashed(text: str) -> np.ndarray:
    return features(WORD.findall(text))


def test_words_late_in_clean_texts_count_against_toxicity():
    toxic = [f"text {i} has a badword in it" for i in range(40)]  # made up for the test
    clean = [" ".join([*(f"plain{k}" for k in range(200)), "badwater", str(i)]) for i in range(40)]
    field = ToxicWords([hashed(t) for t in toxic + clean], [1] * 40 + [0] * 40)
    bad, water = (int(hashed(w)[0, 0]) for w in ("badword", "badwater"))
    assert field.weights.get(water, 0) < 0 < field.weights[bad]


def test_marginals_equal_a_sum_over_all_tag_paths(monkeypatch):
    monkeypatch.setattr(toxicity, "ROW", 3)
    rng = np.random.default_rng(2)
    sizes, follow = np.array([7, 0, 1, 3]), rng.normal(size=(2, 2))
    odds = rng.normal(size=sizes.sum())
    rows = Rows(sizes)
    found = marginals(rows.filled(odds, CLEAN), rows, follow)[0].ravel()[rows.words]
    wanted = []
    for own in np.split(odds, np.cumsum(sizes)[:-1]):
        total, toxic = 0.0, np.zeros(len(own))
        for path in itertools.product((0, 1), repeat=len(own)):
            tags = np.array(path, int)
            weight = np.exp((tags * own).sum() + follow[[0, *path], [*path, 0]].sum())
            total, toxic = total + weight, toxic + weight * tags
        wanted += (toxic / total).tolist()
    assert found == pytest.approx(wanted, abs=1e-9)


def test_toxic_spans_are_places_in_the_original_text(spark):
    """A letter that grows in lower case comes first, and the marked words lie across the end of a row."""
    marked = [(i, " ".join(["İİzmir", *["plain"] * (i % 40), "Badword", "it", "is"]), 1) for i in range(60)]  # made up for the test
    docs = spark.createDataFrame([*marked, *((100 + i, f"İİzmir plain it is {i}", 0) for i in range(60))], "doc_id long, text string, toxic int")
    for r in score_toxicity(docs, docs.select("doc_id", "toxic")).collect():
        assert [r.text[s.start:s.end] for s in r.toxicity.spans] == ["Badword"] * r.toxic


def test_the_pipeline_runs_on_odd_rows(spark, odd, tokenizers, out_dir):
    words = [f"word{i}" for i in range(60)]
    more = [(100 + i, " ".join([*words[i % 7:], f"own{i}" * (i % 3)]), "y") for i in range(40)]
    docs = odd.unionByName(spark.createDataFrame(more, odd.schema))
    docs.write.parquet(f"{out_dir}/documents.parquet")
    docs.selectExpr("doc_id", "1 quality", "0 toxic").where("doc_id is not null").distinct().write.parquet(f"{out_dir}/labels.parquet")
    rows = run(spark, out_dir).collect()
    assert rows and all(len(r.ids) == r.length for r in rows)
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.collect()}


def test_filters_keep_columns_with_the_names_of_their_scores(spark, odd, out_dir):
    clashing = odd.withColumns({"toxicity": F.lit("a"), "quality_score": F.lit("b")})
    odd.selectExpr("doc_id", "1 quality", "0 toxic").write.parquet(f"{out_dir}/labels.parquet")
    for stage in (drop_toxic, drop_poor):
        kept = stage(spark, clashing, out_dir)
        assert kept.columns == clashing.columns and {(r.toxicity, r.quality_score) for r in kept.collect()} <= {("a", "b")}
