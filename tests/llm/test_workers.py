"""What Python workers hold in memory after a task."""

from __future__ import annotations

import multiprocessing
import re
import sys
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pytest

from valuepanel.llm.packing import tokenized_pieces, word_ids
from valuepanel.llm.workers import returning_memory


def held() -> float:
    """MB that this process holds, without mapped files."""
    return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) / 1024


def kept_after_a_task(returning: bool) -> float:
    def lengths(batches: Iterator[int]) -> Iterator[int]:
        memo: dict[str, pa.Array] = {}
        for batch in batches:
            memo |= {f"{batch} {i}": pa.array([str(i) * 20]) for i in range(100_000)}
            yield len(memo)

    before = held()
    list((returning_memory(lengths) if returning else lengths)(iter([1, 2])))
    return held() - before


@pytest.mark.skipif(sys.platform != "linux", reason="reads the process's memory from /proc")
def test_a_worker_returns_memory_after_a_task():
    with multiprocessing.get_context("spawn").Pool(2, maxtasksperchild=1) as pool:
        plain, returned = pool.map(kept_after_a_task, [False, True], chunksize=1)
    assert returned < plain / 2


def test_workers_keep_no_words_after_packing(spark, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    path = str(tmp_path / "letters.json")
    letters = Tokenizer(models.BPE({letter: i for i, letter in enumerate("abcdefgh")}, []))
    letters.pre_tokenizer = pre_tokenizers.Whitespace()
    letters.save(path)

    def words_held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            memo = word_ids(path)
            yield pa.RecordBatch.from_arrays([pa.array([len(memo) + len(memo.parts)])], ["n"])

    docs = spark.createDataFrame([(i, "abc de fgh") for i in range(40)], "doc_id long, text string").repartition(8)
    assert tokenized_pieces(docs, path).agg({"length": "sum"}).first()[0] == 40 * 9
    assert {r.n for r in spark.range(0, 8, 1, 8).mapInArrow(words_held, "n long").collect()} == {0}
