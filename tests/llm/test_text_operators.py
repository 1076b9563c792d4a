"""Text operators on small made-up rows: null, empty, repeated and very long texts, and brute-force results."""

import hashlib
import itertools
import random
import re
import tracemalloc

import numpy as np
import pytest

from ledgerlens.llm import (exact_copies, languages, licenses, mixing, near_copies, neighbours, packing, quality,
                            repeated_passages, sharding)
from ledgerlens.llm.text_arrays import shingle_sets

WORDS = "river stone cloud maple harbor lantern copper meadow signal winter garden bridge silver timber orchard".split()


def prose(seed, words):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def odd_texts():
    """Texts by id, with near copies, shared passages, null, empty and one long text."""
    base, passage = prose(1, 120), prose(99, 20)
    texts = [None, "", " \t\n", "One", base, base, base.replace(" ", "  ", 3), base + " end", "x " + base,
             prose(2, 40) + " " + passage, passage + " " + prose(3, 50), prose(4, 6000), "ÄÖ straße " * 20]
    return dict(enumerate(texts, 10))


def table(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "extra", 1) for i, t in texts.items()]
    # Extra columns have names that operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, shard int")


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, odd_texts())


@pytest.fixture(scope="module")
def no_docs(spark):
    return table(spark, {0: "a"}).where("doc_id < 0")


def test_exact_copies(docs, no_docs):
    got = {r.doc_id: r for r in exact_copies.mark_exact_copies(docs, capacity=2).collect()}
    same = {}
    for i, t in odd_texts().items():
        same.setdefault(re.sub(r"[ \t-\r]+", " ", t or ""), []).append(i)
    for text, ids in same.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (ids[0], len(ids), i == ids[0])
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_copies.mark_exact_copies(no_docs).count() == 0
    repeated = docs.union(docs)
    assert exact_copies.drop_exact_copies(None, repeated, "").count() == len(same)


def test_directory_splits_only_overfull_buckets(spark):
    # Half of the keys share their first five bits, so one side of the directory is deeper.
    keys = [i << 55 for i in range(16)] + [-(i << 58) for i in range(1, 17)]
    records = spark.createDataFrame([(k,) for k in keys * 2], "key long")
    directory = exact_copies.bucket_directory(records, capacity=4)
    slots = {r.slot: r.bucket for r in directory.slots.collect()}
    assert set(slots) <= set(range(2 ** directory.depth)) and len(set(slots.values())) < len(slots)
    held = {}
    for r in directory.locate(records).collect():
        assert slots[(r.key % 2 ** 64) >> (64 - directory.depth)] == r.bucket
        held.setdefault(r.bucket, set()).add(r.key)
    assert sum(map(len, held.values())) == 32 and max(map(len, held.values())) <= 4


def test_texts_of_one_key_are_told_apart(spark):
    texts = spark.createDataFrame([(1, 7, "a"), (2, 7, "b"), (3, 7, "a"), (4, 8, "b")], "id long, key long, text string")
    index = exact_copies.fill_buckets(texts, exact_copies.bucket_directory(texts, capacity=1))
    assert sorted((r.key, r.keep_id, r.group_size) for r in index.collect()) == [(7, 1, 2), (7, 2, 1), (8, 4, 1)]


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_near_copies_match_all_pairs(docs, no_docs, words, percent):
    sets = {}
    for i, t in odd_texts().items():
        w = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j:j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    got = near_copies.group_near_copies(docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in sets.items()}
    assert near_copies.group_near_copies(no_docs).count() == 0


def test_long_near_copies_are_linked_across_small_blocks(spark, monkeypatch):
    base, texts, members = prose(5, 900).split(), {}, []
    for i in range(12):
        texts[i] = " ".join(base[:i * 7] + [f"w{i}"] + base[i * 7:])
        data = np.frombuffer(texts[i].encode(), np.uint8)
        own = next(shingle_sets(data, np.array([0, len(data)]), 5))
        members.append((1, near_copies.set_hash(own), i, len(own)))
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 2_000)
    edges = near_copies.similar_edges(spark.createDataFrame(list(texts.items()), "id long, text string"),
                                      spark.createDataFrame(members, "cluster long, node long, id long, size long"), 5, 80).collect()
    linked, reached = {tuple(e) for e in edges}, {members[0][1]}
    for _ in members:
        reached |= {n for e in linked if reached & set(e) for n in e}
    assert reached == {m[1] for m in members}


def test_comparing_long_texts_takes_little_memory():
    rng = np.random.default_rng(3)
    shared = rng.integers(0, 2 ** 63, 100_000, np.uint64) * np.uint64(2)
    sets = [np.unique(np.r_[shared[:95_000 - 2_000 * (i % 2)], rng.integers(0, 2 ** 63, 5_000, np.uint64)]) for i in range(60)]
    tracemalloc.start()
    label = near_copies.links(sets, 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert not label.any()
    assert peak < 100e6


@pytest.mark.parametrize("large_anchor", [10_000, 3])
def test_repeated_passages_match_brute_force(spark, no_docs, large_anchor):
    texts, first, want = odd_texts(), {}, {}
    passage = prose(98, 25)  # which a third of all documents share, with other text around it
    texts |= {i: f"{prose(i, 9)} {passage if i % 3 == 0 else ''}{prose(i + 500, 9)} {passage if i % 30 == 0 else ''}" for i in range(100, 250)}
    for i, t in texts.items():
        data, gone = (t or "").encode(), set()
        for s in range(len(data) - 49):
            if first.setdefault(data[s:s + 50], i) < i:
                gone.update(range(s, s + 50))
        want[i] = (len(data), len(gone), bytes(b for k, b in enumerate(data) if k not in gone))
    got = repeated_passages.remove_repeated_passages(table(spark, texts), large_anchor=large_anchor).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in got} == want
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


def test_strings_of_large_anchors_are_passed_on_as_hashes():
    text = prose(5, 4000).encode()
    context = np.array([(7, 1, 3, 0, len(text))], repeated_passages.RECORD)
    strings = repeated_passages.DealtStrings(4)
    strings.add(3, text, context)
    rows = strings.rows()
    assert sum(len(repeated_passages.unpacked(r, repeated_passages.STRING)) for _, r, _ in rows) == len(text) - 49
    assert sum(len(r) for _, r, _ in rows) < 20 * len(text) and all(own is None for *_, own in rows)


def test_mix_comes_near_its_targets(spark, no_docs):
    docs = table(spark, {i: prose(i, 5 + i % 40) for i in range(900)})
    rows = mixing.mix_sources(docs, [5, 2, 1], 3).collect()
    by_source = {}
    for r in rows:
        by_source.setdefault(f"s{r.doc_id % 3}" if r.doc_id % 5 else None, []).append(r)
    assert sum(r.size for r in rows) == pytest.approx(sum(own[0].target for own in by_source.values()))
    for own in by_source.values():
        assert abs(sum(r.taken for r in own) - own[0].target) <= 45
    assert all(r.taken <= 3 * r.size for r in rows)
    assert mixing.mix_sources(no_docs).count() == 0


def test_mix_takes_rows_with_null_and_repeated_ids(spark):
    rows = [(i, f"row {i} of many words", "a") for i in range(200)]
    rows += [(None, f"no id {i}", "a") for i in range(3)] + [(7, f"same id {i}", None) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_sources(docs, [1, 1], 2).collect()
    taken = mixing.take_mix(spark, docs, "", [1, 1], 2)
    assert taken.columns == docs.columns
    got = [r.text for r in taken.collect()]
    assert len(got) == sum(r.repeats for r in plan)
    # The small source is taken twice as a whole, each of its rows under the one id as often as the others.
    assert sorted(t for t in got if t.startswith("same id")) == sorted(2 * [f"same id {i}" for i in range(4)])
    assert {got.count(f"no id {i}") for i in range(3)} == {next(r.repeats for r in plan if r.doc_id is None)} != {0}


def test_shards_have_equal_bytes_and_gapless_slots(spark, docs, no_docs):
    many = table(spark, {i: "same text" if i % 3 == 0 else prose(i, 30) for i in range(2000)})
    rows = sharding.shard_by_bytes(many, 4, rows_per_range=200).collect()
    sums = [sum(r["size_"] for r in rows if r["shard_"] == s) for s in range(4)]
    assert max(sums) - min(sums) < 600
    for s in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard_"] == s)
        assert slots == list(range(len(slots)))
    assert sharding.shard_by_bytes(docs, 3).count() == len(odd_texts())
    assert sharding.shard_by_bytes(no_docs, 3).count() == 0


def test_packing_round_trip(docs, no_docs):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, capacity=256).collect()
    for i, t in odd_texts().items():
        pieces = sorted((r.piece, r.ids) for r in rows if r.doc_id == i)
        assert [x for _, ids in pieces for x in ids] == tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
    for s in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == s)
        assert [o for o, _ in own] == list(itertools.accumulate([0] + [n for _, n in own[:-1]]))
        assert sum(n for _, n in own) <= 256
    assert packing.pack_documents(no_docs, path).count() == 0


def test_words_get_the_ids_of_the_whole_text():
    tokenizer = packing.word_tokenizer(packing.default_tokenizer())
    words = ["się", "są", "Erdoğan", "Erdoğ", "příliš", "Tokyo東京", "cafe\u0301", "CAFE\u0301!", "x²", "naïve…", "“word”",
             "end.", "a\u00a0b", "don't", "µm", "m³", "ab\u0661", "word—word"]
    texts = words + [" ".join(words)]
    want = [tokenizer.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode(texts)] == want


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_limit(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    bins, offsets = packing.best_fit(lengths, np.array([100, 4, 6000.0 + 4000]), np.array([1, 0.1, 0.1]), rule)
    for b in set(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 4 and (own ** 2).sum() <= 10_000


def test_licenses(spark, no_docs):
    texts = {1: prose(1, 50) + "\nReleased under the MIT License.", 2: "licensed UNDER the apache license version 2.0",
             3: prose(3, 30), 4: None, 5: "This work is licensed under the\nGNU General Public License, version 3.\n\nMore."}
    got = {(r.doc_id, r.license) for r in licenses.scan_licenses(table(spark, texts)).collect()}
    assert got == {(1, "MIT"), (2, "Apache-2.0"), (5, "GPL-3.0")}
    assert licenses.scan_licenses(no_docs).count() == 0


def test_licenses_within_lines(spark):
    texts = {1: "Copyright 2024 Example Inc. All rights reserved.", 4: prose(1, 30),
             2: "Copyright (c) 2020 Jane Doe. Released under the MIT License.",
             3: "The code in this package is licensed under the Apache License, Version 2.0.",
             5: f"{prose(1, 300)} Licensed under CC BY-NC 4.0. {prose(2, 300)} All rights reserved. All rights reserved."}
    got = {(r.doc_id, r.license, r.passages) for r in licenses.scan_licenses(table(spark, texts)).collect()}
    assert got == {(1, "all-rights-reserved", 1), (2, "MIT", 1), (3, "Apache-2.0", 1), (5, "CC-BY-NC-4.0", 1),
                   (5, "all-rights-reserved", 2)}


def test_similar_licenses_are_told_apart(spark):
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
           "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    texts = {1: gnu.format("program", "General", "2"), 2: gnu.format("program", "General", "3"),
             3: gnu.format("library", "Lesser General", "2.1"), 4: gnu.format("library", "Lesser General", "3"),
             5: gnu.format("program", "Affero General", "3"), 6: licenses.BSD_CONDITIONS + licenses.BSD_DISCLAIMER,
             7: dict(licenses.NOTICES)["BSD-3-Clause"]}
    got = {(r.doc_id, r.license) for r in licenses.scan_licenses(table(spark, texts)).collect()}
    assert got == {(1, "GPL-2.0"), (2, "GPL-3.0"), (3, "LGPL-2.1"), (4, "LGPL-3.0"), (5, "AGPL-3.0"), (6, "BSD-2-Clause"),
                   (7, "BSD-3-Clause")}


def test_neighbours_match_brute_force(spark):
    random_vectors = np.random.default_rng(3).normal(size=(700, 8)).round(2)
    rows = [(i, v.tolist()) for i, v in enumerate(random_vectors)] + [(700 + i, [1.0] * 8) for i in range(20)]
    odd = [(800, None), (801, [0.0] * 8), (802, [1.0, None] + [0.0] * 6), (803, [float("nan")] * 8), (804, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), shard_size=300).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    units = np.array([v for _, v in rows]) / np.linalg.norm([v for _, v in rows], axis=1, keepdims=True)
    hits = 0
    for q in range(0, 720, 50):
        scores = (units @ units[q]).round(12)
        scores[q] = -2
        want = np.lexsort((np.arange(720), -scores))[:5]
        hits += len(set(want) & set(got[q].values()))
    assert hits >= 0.95 * 5 * len(range(0, 720, 50)) and 800 not in got
    assert [got[700][k] for k in range(1, 6)] == [701, 702, 703, 704, 705]


def test_copies_of_queries_are_not_broadcast(spark):
    vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(60)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors, shard_size=20)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_quality_on_held_out_documents(spark, data_root, no_docs):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    graded = quality.grades_from_labels(labels.where("doc_id % 4 <> 0"))
    rows = quality.grade_documents(docs, graded).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    clean = [r.kept for r in rows if r.quality == 1 and r.toxic == 0]
    poor = [r.kept for r in rows if r.quality == 0 or r.toxic == 1]
    assert np.mean(clean) > 0.98 and np.mean(poor) < 0.12
    none = graded.where("doc_id < 0")
    assert quality.grade_documents(no_docs, none).count() == 0
    assert quality.grade_documents(docs.limit(5), none).where("kept").count() == 5


def test_languages_on_held_out_documents(spark, data_root, docs):
    found = languages.document_languages(spark, f"{data_root}/sf0.01")
    rows = found.join(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.98
    known = spark.createDataFrame([(13, "en"), (22, "de")], "doc_id long, lang string")
    got = {r.doc_id: r for r in languages.identify_languages(docs, known).collect()}
    assert got[10].lang_pred == got[11].lang_pred == got[12].lang_pred == "und" and got[22].lang_pred == "de"
    assert {r.lang_pred for r in languages.identify_languages(docs, known.where("lang is null")).collect()} == {"und"}
