"""Secret scans and vector search against brute-force versions on random rows."""

from __future__ import annotations

import random
import re
import time

import numpy as np

from tabspark.llm import nearest, secret_scan

# Pieces of made-up credentials; no real ones.
PIECES = ["password", "API_key", "apikey", "Token", "secret", "=", ":", " ", "'", '"', "abcdefgh", "x9/+", "AKIA", "ABCDEF012345",
          "0123456789abcdef" * 2, "é", "\U0001f600", "\n", "f"]


def expected(text):
    rules = [
        (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
        (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    ]
    return sorted((m.start(), i, m.end()) for i, (pattern, good) in enumerate(rules) for m in re.finditer(pattern, text) if good(m))


def test_secrets_equal_plain_pattern_search(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(40))) for _ in range(600)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ledger = secret_scan.scan_unseen(docs).checkpoint()
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in secret_scan.findings_by_path(docs, ledger).collect()}
    assert got == {i: expected(t or "") for i, t in enumerate(texts)}
    assert {rule for spans in got.values() for _, rule, _ in spans} == {0, 1, 2}
    assert secret_scan.scan_unseen(docs.where("false")).count() == 0


def test_a_long_list_of_checksums_is_scanned_in_linear_time(spark):
    docs = spark.range(1).selectExpr("id doc_id", "repeat(concat(repeat('0a', 16), ' '), 300000) text")
    start = time.monotonic()
    spans = secret_scan.scan_unseen(docs).first()["spans"]
    assert len(spans) == 300_000 and tuple(spans[-1]) == (33 * 299_999, 2, 33 * 300_000 - 1)
    assert time.monotonic() - start < 60


def test_search_over_many_blocks_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", 20)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 15)
    monkeypatch.setattr(nearest, "MERGED_LISTS", 3)
    cells = np.random.default_rng(1).integers(-3, 4, (300, 4))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(cells)], "vec_id long, vec array<long>")
    got = [tuple(r) for r in nearest.top_k(vectors.where("vec_id % 10 = 0"), vectors, 5).orderBy("query_id", "rank").collect()]
    want = []
    for q in range(0, 300, 10):
        best = sorted((-int(cells[q] @ cells[i]), i) for i in range(300) if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == want
    assert nearest.top_k(vectors.where("false"), vectors).count() == nearest.top_k(vectors, vectors.where("false")).count() == 0
