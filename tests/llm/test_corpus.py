"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import itertools
import re
from functools import cache
from importlib.resources import files

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabspark.llm import common, decontamination, licences, near_duplicates, nearest, packing, personal_data
from tabspark.llm import secret_scan, sharding, token_files, toxicity

# All texts, credentials and addresses below are made up for these tests.
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
ROWS = [
    (1, "a b c d e f g", 9), (2, "a b c d e f g", 9), (2, "a b c d e f g", 9), (3, None, 9), (4, "", None),
    (None, "call +1 234 567 8901 or mail x.y@example.org, token = abcdefgh12", 1),
    (5, f"intro {PASSAGE} outro", 1), (6, "Short ITEM here", 2), (7, "word " * 30_000, 3),
]
SCHEMA = "doc_id long, text string, component long"
VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@cache
def plain_tokenizer(name):
    return Tokenizer.from_file(common.tokenizer_path(name))


@given(st.lists(st.sampled_from([*"aZé. '\n\t\x1c\x85 　́", "'s", "12", "<|endoftext|>", "<|startoftext|>", "  "]), max_size=30))
@settings(max_examples=200, deadline=None)
def test_encoding_by_words_equals_whole_texts(parts):
    text = "".join(parts)
    for name in VOCABULARIES:
        encoder = common.load_encoder(common.tokenizer_path(name))
        whole = plain_tokenizer(name).encode(text, add_special_tokens=False).ids
        assert encoder.encode(text, 7).tolist() == [*whole, 7]


@given(st.text(st.sampled_from("aZ9's\u00c0\u00df\u00d0\u00d7\u00ff\u0130\u0301\u03a3\u2019\u2026\u2028\u00a0</w>|![ \n\x00\x7f"), max_size=40))
@settings(max_examples=400, deadline=None)
def test_parts_of_western_words_equal_whole_texts(text):
    whole = plain_tokenizer("word_bpe_49k.json").encode(text, add_special_tokens=False).ids
    assert common.load_encoder(common.tokenizer_path("word_bpe_49k.json")).encode(text, 7).tolist() == [*whole, 7]


def test_words_share_their_parts():
    encoder = common.SpacelessTextEncoder(common.tokenizer_path("word_bpe_49k.json"))
    encoder.encode("Été (été) ÉTÉ, été! \u4e00été", 7)
    assert set(encoder.known) == {"été", "(", ")", ",", "!", "\u4e00été"}


@pytest.mark.parametrize("text", ["x" + " " * 1_000_000 + "y", "ab1" * 50_000, "\x00\t\u3000 \U0001f600é"])
def test_extreme_texts_are_encoded_alike(text):
    for name in VOCABULARIES:
        whole = plain_tokenizer(name).encode(text, add_special_tokens=False).ids
        assert common.load_encoder(common.tokenizer_path(name)).encode(text, 7).tolist() == [*whole, 7]


def test_plain_words_are_put_together_from_known_parts(monkeypatch):
    encoder, sent = common.SpacelessTextEncoder(common.tokenizer_path(VOCABULARIES[1])), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: sent.extend(texts) or encode(texts))
    for text in ("Don't stop, at 12.", "(STOP) at don't  12,12"):
        whole = plain_tokenizer(VOCABULARIES[1]).encode(text, add_special_tokens=False).ids
        assert encoder.encode(text, 7).tolist() == [*whole, 7]
    assert sorted(sent) == sorted(["don", "'t", "stop", ",", "at", "1", "2", ".", "(", ")"])


def test_special_tokens_in_texts_are_one_id():
    for name, end in zip(VOCABULARIES, (50256, 49407)):
        encoder = common.load_encoder(common.tokenizer_path(name))
        assert encoder.encode("<|endoftext|>", 7).tolist() == [end, 7]
        assert encoder.encode("one<|endoftext|> two", 7).tolist().count(end) == 1


def test_links_connect_the_same_fingerprints_as_all_pairs(spark):
    rng = np.random.default_rng(5)
    prints = {0, -1}
    for centre in rng.integers(-2**62, 2**62, 6).tolist():
        for _ in range(12):
            a, b = (1 << int(i) for i in rng.integers(0, 62, 2))
            prints |= {centre, centre ^ a, centre ^ a ^ b, centre ^ (a << 1) ^ b ^ 1}
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = near_duplicates.connected_components(near_duplicates.fingerprint_links(frame)).collect()
    root = {p: p for p in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                root[a] = root[b] = min(root[a], root[b])
        if all(root[r] == r for r in root.values()):
            break
    assert {p: root[p] for p in prints} == {p: p for p in prints} | {r["node"]: r["root"] for r in got}


def test_one_row_of_each_group_stays(docs, nothing):
    kept = near_duplicates.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 3, 5, 6, 7]
    assert near_duplicates.keep_one_per_group(nothing).count() == 0


def test_whole_licence_texts_match_in_any_spelling(spark):
    known = spark.createDataFrame(licences.known_licences(), "name string, text string")
    mit = "Copyright (c) 2020 Somebody\n\n" + licences.MIT.upper().replace("SUBLICENSE", "sublicence")
    rows = spark.createDataFrame([(1, mit), (2, licences.MIT + " more"), (3, None), (4, "")], "doc_id long, text string")
    got = {r["doc_id"]: r["licence"] for r in licences.licence_matches(rows, known).collect()}
    assert got == {1: "MIT", 2: None, 3: None, 4: None}


def test_copyright_lines_of_any_form_do_not_matter(spark):
    known = spark.createDataFrame(licences.known_licences(), "name string, text string")
    heads = [
        "Copyright Jane Doe", "Copyright The Example Authors", "Copyright (c) 2020 Jane Doe\nAll rights reserved.",
        "Copyright [yyyy] [name of copyright owner]", "// Copyright by Example Ltd. All rights reserved.", "(c) 2020 Jane Doe",
        "Copyright: 2020, Jane Doe", "© Jane Doe",
    ]
    texts = [f"{head}\n\n{licences.MIT}" for head in heads]
    # One word in each line, or a break before each "copyright".
    for name, text in [("MIT", licences.MIT)] + [r for r in licences.known_licences() if r[0] in ("BSD-3-Clause", "MPL-2.0")][:9]:
        texts.append(re.sub(r"\s+(?=copyright)", "\n", " ".join(text.split()), flags=re.IGNORECASE))
    texts.append("\n".join(licences.MIT.split()))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["licence"] for r in licences.licence_matches(docs, known).collect()}
    assert [i for i in range(len(texts)) if not got[i]] == []


def test_common_licences_headers_and_notice_lines_are_known(spark):
    texts = files("tabspark.llm").joinpath("licence_texts")
    gpl = texts.joinpath("GPL-3.0.txt").read_text()
    rows = [
        ("Apache-2.0", [], " ".join(texts.joinpath("Apache-2.0.txt").read_text().split())),
        ("GPL-3.0", [], gpl[:gpl.index("END OF TERMS")]),
        ("Apache-2.0", ["Apache-2.0"], "# Copyright 2020 Somebody\n# " + licences.APACHE_HEADER.replace("\n", "\n# ")),
        (None, ["Apache-2.0", "MIT"], "Some words.\nReleased under the MIT License.\nLicensed under the Apache License, Version 2.0."),
        (None, ["CC-BY-NC-4.0"], "Licensed under CC BY-NC 4.0.\nmore"),
        (None, ["GPL-3.0"], "This work is licensed under the GNU General Public License, version 3.\nmore"),
        (None, [], "The book was published under the old name.\nWe talked of the MIT License."),
    ]
    known = spark.createDataFrame(licences.known_licences(), "name string, text string")
    docs = spark.createDataFrame([(i, r[2]) for i, r in enumerate(rows)], "doc_id long, text string")
    got = {r["doc_id"]: (r["licence"], r["notices"]) for r in licences.licence_matches(docs, known).collect()}
    assert got == {i: r[:2] for i, r in enumerate(rows)}


@given(st.lists(st.integers(-5, 5), max_size=12))
@settings(deadline=None)
def test_maximal_segments_hold_the_best_sum(scores):
    found = toxicity.maximal_segments(scores)
    sums = [sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    assert max((s for _, _, s in found), default=0) == max([0, *sums])
    assert all(sum(scores[a:b]) == s for a, b, s in found)
    assert all(x[1] <= y[0] for x, y in itertools.pairwise(found))


def test_toxic_rows_go_and_clean_rows_stay(spark):
    rows = [(i, f"plain words number {i} " + ("you vile fool" if i % 4 == 0 else "good day"), "x") for i in range(200)]
    rows += [(None, None, "x"), (900, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(200) if i % 4} | {None, 900}
    assert toxicity.drop_toxic(docs, labels.where("false")).count() == len(rows)


def test_a_large_vocabulary_of_common_words_keeps_toxic_texts_apart(spark):
    # Made-up rows: thousands of words that mean nothing, and one passage that marks toxic texts.
    rng = np.random.default_rng(0)
    texts = [" ".join(f"w{i}" for i in rng.zipf(1.3, 200) % 50_000) for _ in range(1500)]
    rows = [(i, t + " you vile rotten fool go away" * (i % 10 == 0), int(i % 10 == 0)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic").where("doc_id < 1000"))
    got = [model.probability(text) >= toxicity.THRESHOLD for _, text, _ in rows[1000:]]
    assert got == [bool(toxic) for *_, toxic in rows[1000:]]


@given(st.lists(st.integers(1, 20), min_size=1, max_size=40))
def test_tree_packs_like_plain_first_fit_decreasing(lengths):
    bins, offsets = packing.first_fit_decreasing(np.array(lengths), 20)
    used: list[int] = []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        place = next((b for b, u in enumerate(used) if u + lengths[i] <= 20), len(used))
        used += [0] * (place == len(used))
        assert (bins[i], offsets[i]) == (place, used[place])
        used[place] += lengths[i]


def test_packed_pieces_cover_every_document(docs, nothing):
    path = common.tokenizer_path(VOCABULARIES[0])
    rows = packing.pack_documents(docs, path, capacity=64).toPandas()
    assert rows["length"].sum() == rows[rows["start"] == 0]["doc_tokens"].sum()
    assert (rows["start"] == 0).sum() == len(ROWS)
    assert rows.groupby("sequence_id")["length"].sum().max() <= 64
    assert packing.pack_documents(nothing, path).count() == 0


def test_packed_sequences_hold_the_texts(docs):
    path = common.tokenizer_path(VOCABULARIES[0])
    rows = packing.pack_documents(docs, path, capacity=64).toPandas()
    tokenizer, found, text = common.load_encoder(path).tokenizer, [], []
    for _, pieces in rows.groupby("sequence_id"):
        sequence = b"".join(pieces.sort_values("offset")["ids"])
        for at, length, ids in zip(pieces["offset"], pieces["length"], pieces["ids"]):
            assert sequence[4 * at:4 * (at + length)] == ids
    for ids in rows[rows["doc_tokens"] == rows["length"]]["ids"]:
        *words, end = np.frombuffer(ids, "<u4").tolist()
        assert end == packing.END_ID
        found.append(tokenizer.decode(words))
    for ids in rows[rows["doc_tokens"] > rows["length"]].sort_values("start")["ids"]:
        text += np.frombuffer(ids, "<u4").tolist()
    assert sorted([*found, tokenizer.decode(text[:-1])]) == sorted(r[1] or "" for r in ROWS)


def test_shards_are_contiguous_and_near_equal(spark, nothing):
    docs = spark.range(5000).selectExpr("id doc_id", "repeat('é', cast(id % 50 as int)) text", "1 size")
    placed = sharding.assign_shards(docs, 7)
    assert placed.columns == [*docs.columns, "shard", "slot"]
    assert placed.select(docs.columns).exceptAll(docs).count() == 0 and placed.count() == 5000
    rows = placed.withColumn("size", sharding.row_bytes("text")).toPandas().sort_values("doc_id")
    totals = rows.groupby("shard")["size"].sum()
    assert rows["shard"].is_monotonic_increasing and totals.max() - totals.min() <= 2 * rows["size"].max()
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard")["slot"])
    assert sharding.assign_shards(nothing).count() == 0


def test_secrets_are_scanned_once_per_content(spark, docs):
    ledger = secret_scan.scan_unseen(docs).checkpoint()
    assert ledger.count() == 6
    assert secret_scan.scan_unseen(docs, ledger).count() == 0
    assert secret_scan.scan_unseen(docs, ledger, rule_version=2).count() == 6
    found = {r["doc_id"]: r["spans"] for r in secret_scan.findings_by_path(docs, ledger).collect()}
    text = ROWS[5][1]
    match = re.search(r"token = \w+", text)
    assert [(s["start"], s["end"]) for s in found[None]] == [match.span()]
    assert found[3] == found[1] == []


@given(st.lists(st.integers(0, 2**32 - 1), max_size=50), st.integers(1, 9))
def test_token_files_round_trip(ids, block):
    assert token_files.decode_ids(token_files.encode_ids(np.array(ids, "<u4"), block)).tolist() == ids


def test_token_files_keep_id_order(spark, docs, tmp_out):
    token_files.write_token_files(docs, f"{tmp_out}/ids", common.tokenizer_path(VOCABULARIES[1]))
    rows = token_files.read_token_files(spark, f"{tmp_out}/ids").orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 2, 3, 4, 5, 6, 7]
    assert [r["start"] for r in rows] == [0, *itertools.accumulate(r["n_tokens"] for r in rows)][:-1]


def test_top_k_with_ties_and_odd_vectors(spark):
    rows = [(i, [float(i % 3), 1.0], 0) for i in range(30)]
    rows += [(100, [1.0, 0.0], 0), (200, None, 0), (300, [float("nan"), 1.0], 0), (400, [None, 1.0], 0), (None, [1.0, 1.0], 0)]
    vectors = nearest.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int"), 1)
    got = nearest.top_k(vectors.where("vec_id % 100 = 0"), vectors, 3).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 1), (0, 2, 2, 1), (0, 3, 3, 1), (100, 1, 2, 2), (100, 2, 5, 2), (100, 3, 8, 2)]


@given(st.text(alphabet="a1205.@+- (:/", max_size=40))
@settings(max_examples=500)
def test_anchored_parsers_equal_whole_text_patterns(text):
    found = personal_data.find_personal_data(text)
    emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    phones = [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    ips = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
           if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, spans in (("email", emails), ("phone", phones), ("ip", ips)):
        assert [(a, b) for k, a, b in found if k == kind] == spans


def test_masked_rows_keep_their_columns(docs):
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[None] == "call <phone> or mail <email>, token = abcdefgh12" and masked[3] is None


def test_shared_passages_are_found_whole(spark, docs, nothing):
    items = spark.createDataFrame([(1, PASSAGE), (2, "short item"), (3, None), (4, ""), (None, PASSAGE)],
                                  "item_id long, text string")
    rows = {r["doc_id"]: (r["n_hit"], r["item_ids"]) for r in decontamination.contamination(docs, items).collect()}
    assert rows[5] == (12, ["1"]) and rows[6] == (2, ["2"])
    assert all(v == (0, []) for k, v in rows.items() if k not in (5, 6))
    assert decontamination.drop_contaminated(docs, items).count() == len(ROWS) - 2
    assert decontamination.contamination(nothing, items).count() == 0
    assert decontamination.drop_contaminated(docs, items.where("false")).count() == len(ROWS)


def test_long_texts_reach_python_in_small_batches(spark, docs):
    near_duplicates.near_duplicate_groups(docs)
    long = spark.range(2_000, numPartitions=1).selectExpr("repeat('word ', 2000) as text")

    def sizes(batches):
        yield from (batch[["text"]].assign(n=batch["text"].str.len().sum())[["n"]].head(1) for batch in batches)

    assert max(r["n"] for r in long.mapInPandas(sizes, "n long").collect()) < 2 * common.BATCH_BYTES
