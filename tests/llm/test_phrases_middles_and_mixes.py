"""Phrases, rearranged texts and source mixes against plain computations, on odd rows made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from valuepanel.llm.fill_middle import cut_frames, draws, fill_in_middle, filled_texts, framed, text_digests
from valuepanel.llm.mixing import mix_sources, settle, source_targets
from valuepanel.llm.phrases import PhraseTrie, collocations, frequent_phrases

SCHEMA = "doc_id long, text string, lang string, source string, n string, copies int, first string"


@pytest.fixture(scope="module")
def docs(spark):
    """Common phrases, null and empty texts, repeated rows, a null id, other scripts, and clashing column names."""
    rng = random.Random(5)
    words = ["new", "york", "the", "city", "of", "Größe", "東京", "a b", "ÀB", "x"]
    texts = [" ".join(rng.choices(words, weights=range(10, 0, -1), k=rng.randrange(60))) + rng.choice([".", "\n", "\t new york, "]) for _ in range(150)]
    texts += [None, "", " \t\n", "<P> marked", "a<S", "New York\vNEW York. " * 40, "word" * 9_000, "naïve 🙂 text " * 700]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None]), "x", 7, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[-4:], (None, "no id here", "en", "a", "x", 7, "y")], SCHEMA)


def plain_collocations(rows, least, inside, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, total, out = defaultdict(Counter), Counter(), []
    for r in rows:
        lang = "und" if r.lang is None else r.lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (r.text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        gone = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= inside * c[q]}
        scored = []
        for p in found.keys() - gone:
            a = c[p]
            worst, _, left, right = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            scored.append((-worst, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("least,top", [(10, 2_000), (2, 25)])
def test_collocations_equal_a_plain_count(docs, least, top):
    found = sorted(map(tuple, collocations(docs, least, top=top).collect()))
    assert found == plain_collocations(docs.collect(), least, 50, top) and found


def test_collocations_of_an_empty_table(docs):
    assert collocations(docs.limit(0)).count() == 0


def test_spilled_runs_add_up(docs):
    one = docs.coalesce(1)
    assert sorted(map(str, frequent_phrases(one, 3, most=10).collect())) == sorted(map(str, frequent_phrases(one, 3).collect()))


def test_trie_bursts_and_leaves_in_sorted_runs():
    trie, plain = PhraseTrie(burst=20), Counter()
    rng = np.random.default_rng(1)
    for _ in range(30):
        words = rng.integers(1, 9, (200, 3))
        codes, counts = np.unique((words[:, 0] << 42) | (words[:, 1] << 21) | words[:, 2], return_counts=True)
        trie.add(codes, counts)
        plain.update(dict(zip(codes.tolist(), counts.tolist())))
    assert trie.deep and trie.size == len(plain)
    runs = [*trie.spill(len(plain) // 2), *trie.spill(0)]
    assert all((np.diff(codes) > 0).all() for codes, _ in runs) and not trie.size
    assert {k: v for codes, counts in runs for k, v in zip(codes.tolist(), counts.tolist())} == plain


@pytest.mark.parametrize("size", [3, 8_192])
def test_middles_move_to_the_end_and_back(docs, size):
    filled = fill_in_middle(framed(docs, size))
    found = sorted(map(str, zip(map(tuple, text_digests(filled).collect()), (r.output for r in filled_texts(filled).collect()))))
    wanted = []
    for r in docs.collect():
        text = r.text or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        h1, h2, h3, h4 = draws(r.doc_id, 1)
        form, sizes, output = "plain", (None, None), text
        if text and not re.search("<[PSM]>", text) and h3 % 100 < 90:
            a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
            prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
            form, sizes = "spm" if h4 % 100 < 20 else "psm", (len(prefix), len(middle))
            output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (output, text)]
        wanted.append(str(((r.doc_id, len(units), form, *sizes, *digests), output)))
    assert found == sorted(wanted)


def test_frames_hold_whole_units():
    n, frames = cut_frames("ab, cd🙂ef".encode(), 2)
    assert n == 6 and [f[:2] for f in frames] == [(0, 0), (2, 3), (4, 6)]
    assert b"".join(f[2] for f in frames).decode() == "ab, cd🙂ef"


def test_rounding_keeps_words_and_expected_copies():
    sizes, parts = [90, 40, 40, 25, 10, 3, 2, 1, 1], 0.3
    rng = random.Random(2)
    picked = np.zeros(len(sizes))
    for _ in range(6_000):
        left = [parts] * len(sizes)
        whole, open_ = settle(sizes, left, [rng.random() for _ in sizes])
        if open_ >= 0:
            assert abs(sum(s * w for s, w in zip(sizes, whole)) + left[open_] * sizes[open_] - parts * sum(sizes)) < 1e-6
            whole[open_] = left[open_]
        picked += whole
    assert np.abs(picked / 6_000 - parts).max() < 0.03


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1_000), ("c", 90), (None, 0), ("c", 100)], "source string, size long")
    found = {r.source: r.target for r in source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 20.0, "b": 1_800 - 20 - 380, "c": 380.0, None: 0.0})


def test_mix_comes_near_its_targets_and_repeats_itself(docs):
    once, again = (mix_sources(x).collect() for x in (docs, docs.repartition(5)))
    assert sorted(map(str, once)) == sorted(map(str, again)) and len(once) == docs.count()
    count = Counter(r.doc_id for r in docs.collect())
    assert Counter(r.doc_id for r in once) == count
    words = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    for source in {r.source for r in once}:
        rows = [r for r in once if r.source == source]
        assert rows[0].source_size == sum(r.size for r in rows)
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= max(r.size for r in rows) / 2 + 1e-6
    assert all(r.size == words[r.doc_id] and r.taken == r.copies * r.size <= 2 * r.size for r in once)
    assert sum({r.source: r.target for r in once}.values()) == pytest.approx(1.5 * sum(r.size for r in once))


def test_mix_of_an_empty_table(docs):
    assert mix_sources(docs.limit(0)).count() == 0
