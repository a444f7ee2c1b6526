"""Vector searches and web archives against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from valuepanel.llm.near_vectors import link_vectors
from valuepanel.llm.top_products import top_products
from valuepanel.llm.warc import archive_pages


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))
    x = centres[rng.integers(0, 12, 160)] + 0.14 * rng.standard_normal((160, 16))
    x[5] = x[4]
    return x


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, vectors[4].tolist(), None), (905, [1.0], 0)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")


def test_links_match_brute_force(table, vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(160)[:, None] % 2 == np.arange(160) % 2)
    lowest = np.arange(160)
    for _ in range(160):
        lowest = np.where(linked, lowest[None, :], 999).min(axis=1)
    rows = {r.vec_id: r for r in link_vectors(table, most=20).collect()}
    assert linked.sum() > 400
    assert [rows[i].n_links for i in range(160)] == (linked.sum(axis=1) - 1).tolist()
    assert [rows[i].component_id for i in range(160)] == lowest.tolist()
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(900, 906))
    assert link_vectors(table.limit(0)).count() == 0


def test_top_products_match_brute_force(table, vectors):
    whole = np.floor(1024 * vectors)
    ids = np.r_[0:160, 904]
    whole = np.vstack([whole, whole[4]])
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_products(table, "vec_id % 40 = 0", at_once=2, seeds=30).collect()}
    for q in range(0, 160, 40):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:10]
        assert [found[q, k + 1] for k in range(10)] == [(ids[i], score[i]) for i in order]
    assert top_products(table.limit(0), "true").count() == 0


def test_archived_pages_come_back(spark):
    pages = [(1, "http://a.example", "é" * 600), (2, None, "é" * 600), (3, "x", None), (4, "x", "short"), (5, "x", "short\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in archive_pages(table).collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert [(rows[i].record_type, rows[i].refers_to) for i in (1, 2, 4)] == [("revisit", 2), ("response", None), ("response", None)]
    assert archive_pages(table.limit(0)).count() == 0
