"""The columns in which byte-pair encoding takes frequent words to its tasks."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from valuepanel.llm import byte_pairs
from valuepanel.llm.byte_pairs import Words, hashes


def known(words: list[str]) -> Words:
    ids = pa.array([w.encode() for w in words], pa.binary())
    return Words(pa.table({"word": pa.array(words, pa.string()), "ids": ids, "hash": pa.array(hashes(words).view("int64"))}))


def test_frequent_words_take_little_memory():
    words = known([f"word {i}" for i in range(200_000)])
    tracemalloc.start()
    try:
        assert words.ids(["word 7", "other", "word 199999"]) == [b"word 7", None, b"word 199999"]
        assert tracemalloc.get_traced_memory()[0] < 5_000_000
    finally:
        tracemalloc.stop()


def test_words_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(byte_pairs.xxhash, "xxh64_intdigest", lambda word: len(word))
    found = known(["ab", "cd", "abc"]).ids(["ab", "cd", "xy", "abc", "abcd", ""])
    assert sorted(x for x in found[:2] if x) in ([b"ab"], [b"cd"]) and found[2:] == [None, b"abc", None, None]
    assert found[0] in (None, b"ab") and found[1] in (None, b"cd")
    assert Words(None).ids(["a"]) == [None]
