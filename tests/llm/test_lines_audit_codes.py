"""Repeated lines, the filter audit and vector codes against brute-force versions on made-up rows."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np

from tabspark.llm import filter_audit, line_dedup, vector_codes

COMMON = "This made-up line is long enough to be a boilerplate line"


def test_repeated_lines_stay_once(spark):
    texts = [f"own line {i}\n  {COMMON.upper() if i % 2 else COMMON}\t\nshort" for i in range(6)]
    rows = [*enumerate(texts), (6, None), (7, ""), (None, COMMON), (3, texts[3]), (8, "é" * 39 + "\n" + "x" * 50_000)]
    rows += [(20 + i, "é" * 40 + "\n" + "é" * 39) for i in range(4)]
    docs = spark.createDataFrame([(i, t, 9) for i, t in rows], "doc_id long, text string, n_lines int")
    got = sorted((r["doc_id"] or -1, r["text"], r["n_lines"], r["n_dropped"]) for r in
                 line_dedup.drop_repeated_lines(docs, batches=5).collect())

    def key(line):
        return line.strip(" \t\n\v\f\r").translate(str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)}))

    holders: dict[str, list[int]] = {}
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders.setdefault(k, []).append(-1 if i is None else i)
    want = []
    for i, text in rows:
        i, lines = -1 if i is None else i, (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        want.append((i or -1, "\n".join(kept), len(lines), len(lines) - len(kept)))
    assert got == sorted(want) and sum(r[3] for r in got) == 7
    assert line_dedup.drop_repeated_lines(docs.where("false")).count() == 0


def test_smaller_ids_take_back_earlier_counts(spark, tmp_out):
    long = " ".join(f"w{i}" for i in range(120))
    rows = [(9, long, "en"), (8, "A B", "en"), (7, None, None), (6, "", ""), (5, long, "fr"), (4, "a # a a a a", "en"),
            (3, long, "en"), (3, long, "en"), (2, "A B", "fr"), (None, long, "en")]
    for at in range(0, len(rows), 3):  # files arrive with falling ids
        spark.createDataFrame(rows[at:at + 3], "doc_id long, text string, lang string").coalesce(1).write.mode(
            "append").parquet(f"{tmp_out}/documents.parquet")
    labels = spark.createDataFrame([(9, 1, 0), (3, 1, None), (2, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    counts = filter_audit.count_failures(spark, f"{tmp_out}/documents.parquet", labels, files_per_batch=1)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_orders(counts).collect()}

    smallest: dict[str, float] = {}
    for i, text, _ in rows:
        smallest[text or ""] = min(smallest.get(text or "", np.inf), np.inf if i is None else i)
    docs = []
    for i, text, part in rows:
        text, words = text or "", re.findall(r"[^\x20\x09-\x0D]+", text or "")
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": smallest[text] < (np.inf if i is None else i)}
        docs.append((part or "", {f for f in fails if fails[f]}, i in (9, 3), i == 2))
    assert len(got) == 3 * 120 * 5
    removed = {}
    for order in map("".join, permutations("ABCDE")):
        for step, name in enumerate(order, 1):
            for part in ("en", "fr", ""):
                own, before = [d for d in docs if d[0] == part], set(order[:step - 1])
                out = [d for d in own if name in d[1] and not d[1] & before]
                want = (sum(not d[1] & {*before, name} for d in own), len(out), sum(name in d[1] for d in own) - len(out),
                        sum(d[1] == {name} for d in own), sum(d[2] for d in out), sum(d[3] for d in out))
                assert got[part, order, step][:6] == want
                removed[part, name] = removed.get((part, name), 0) + len(out)
    assert all(v[6] == removed[k[0], k[1][k[2] - 1]] for k, v in got.items())


def test_codes_equal_plain_rounds_of_full_search(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(700, 6)) * 0.2, 2)
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist(), None if i % 3 else i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [None] * 6, 1), (902, [float("nan")] * 6, 1), (903, [float("inf")] + [0.0] * 5, 1), (904, [1.0], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(4)
    codes, books = vector_codes.compress_vectors(frame, parts=3, entries=32, rounds=4)
    got = {r["vec_id"]: (list(r["code"]), r["error"]) for r in codes.collect()}

    cells = np.floor(vectors * 256).astype(int).reshape(-1, 3, 2)
    entries = cells[:32].copy()
    for step in range(5):
        squares = ((cells[:, None] - entries[None]) ** 2).sum(3)
        nearest = squares.argmin(1)
        if step < 4:
            for part in range(3):
                for e in range(32):
                    own = cells[nearest[:, part] == e, part]
                    if len(own):
                        entries[e, part] = own.sum(0) // len(own)
    assert (books == entries.transpose(1, 0, 2)).all()
    assert got == {i: (nearest[i].tolist(), int(squares[i].min(0).sum())) for i in range(len(vectors))}
    assert vector_codes.compress_vectors(frame.where("false"))[0].count() == 0
