"""Draws like a target, min-max groups and phrases against brute force, on small made-up rows."""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from ledgerlens.llm import importance, min_max_copies, phrases

WORDS = "river stone cloud maple harbor lantern copper meadow signal winter garden bridge silver timber orchard".split()
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def prose(seed, words):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def odd_rows():
    """(doc_id, text, lang): near copies, null ids and texts, repeated rows, one long text and odd characters."""
    base = prose(1, 90)
    texts = [None, "", " \t\n", "One", base, base, base.replace(" ", " \n ", 4), base + " end", "x " + base, base.upper(),
             prose(4, 5000), "ÄÖ straße—eins, " * 20, "a" * 5000, "New York! New York? new york.\x1fnew york" * 3]
    rows = [(i, t, ["en", None, "und"][i % 3]) for i, t in enumerate(texts, 10)]
    rows += [(i, prose(i % 40, 12 + i % 30), "en") for i in range(100, 400)]
    return rows + [rows[5], rows[200], (None, base + " tail", None), (None, "no id", "en")]


def table(spark, rows):
    # Extra columns have names that operators use themselves.
    return spark.createDataFrame([(*r, 1, "b", 2.0, 3) for r in rows],
                                 "doc_id long, text string, lang string, rank int, node string, score double, n int")


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, odd_rows())


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("doc_id < 0")


def ordered(rows):
    return sorted(rows, key=lambda r: [(x is None, x) if x is not None else (True, 0) for x in r])


@pytest.mark.parametrize("longest, head", [(1, 5), (2, 0), (3, 50)])
def test_draw_matches_brute_force(spark, docs, no_docs, longest, head):
    target = spark.createDataFrame([(prose(7, 60) + " orchard" * 30,), (None,)], "text string")

    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        runs = [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(r.encode()) % 500 for r in runs]

    of_all, of_target = Counter(), Counter()
    for _, text, _ in odd_rows():
        of_all.update(buckets(text)[1])
    for (text,) in target.collect():
        of_target.update(buckets(text)[1])
    gains = [math.floor(1000 * math.log((of_target[b] + 1) * (of_all.total() + 500) / ((of_all[b] + 1) * (of_target.total() + 500))))
             for b in range(500)]
    want = []
    for doc_id, text, _ in odd_rows():
        words, own = buckets(text)
        u = (int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        weight = sum(gains[b] for b in own)
        want.append((doc_id, words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(u)))))
    able = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    drawn = {id(r): i for i, r in enumerate(able[:len(able) * 10 // 100], 1)}
    want = [(*r, drawn.get(id(r))) for r in want]
    got = importance.draw_like_target(docs, target, longest, buckets=500, head=head).collect()
    assert ordered(map(tuple, got)) == ordered(want)
    assert importance.draw_like_target(no_docs, target, longest).count() == 0


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_blocks_of_a_text_hold_every_run_once(longest, monkeypatch):
    monkeypatch.setattr(importance, "BLOCK_BYTES", 50)
    text = prose(5, 200) + "  "
    runs = [tuple(words[i:i + longest]) for words, own in importance.word_blocks(text.encode(), longest) for i in range(own)]
    words = text.encode().split()
    assert [r for r in runs if len(r) == longest] == [tuple(words[i:i + longest]) for i in range(len(words) - longest + 1)]


def test_chunks_own_every_word_once(monkeypatch):
    monkeypatch.setattr(phrases, "LONGEST_CHUNK", 7)
    words = (prose(6, 300) + " same" * 40).encode().split()
    chunks = list(phrases.chunks_of(b" ".join(words), 5))
    assert [w for own, chunk in chunks for w in chunk.split()[:own]] == words and len(chunks) > 40
    assert all(len(chunk.split()) == own + 4 for own, chunk in chunks[:-5])


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_min_max_groups_match_all_pairs(docs, no_docs, words, percent):
    rows, sets = odd_rows(), []
    for _, text, _ in rows:
        w = re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER))
        sets.append({tuple(w[j:j + words]) for j in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            # A row without id is grouped with rows of its own set alone.
            if sets[a] == sets[b] or None not in (rows[a][0], rows[b][0]):
                old, new = group[b], group[a]
                group = [new if g == old else g for g in group]
    firsts = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    got = min_max_copies.group_similar_documents(docs, words, percent)
    want = [(r[0], len(s), firsts[g], r[0] == firsts[g]) for r, s, g in zip(rows, sets, group)]
    assert ordered(map(tuple, got.collect())) == ordered(want)
    assert min_max_copies.group_similar_documents(no_docs).count() == 0


def test_more_bands_miss_fewer_pairs():
    bands = min_max_copies.bands_needed(85, 8, 1e-6)
    assert bands % 2 == 0 and (1 - 0.85 ** 8) ** bands <= 1e-6 < (1 - 0.85 ** 8) ** (bands - 2)


@pytest.mark.parametrize("longest, least, absorbed", [(5, 3, 100), (3, 2, 60)])
def test_phrases_match_brute_force(docs, no_docs, longest, least, absorbed):
    counts = defaultdict(Counter)
    for _, text, lang in odd_rows():
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    want = []
    for lang, found in counts.items():
        total = sum(f for run, f in found.items() if len(run) == 1)
        frequent = {run: f for run, f in found.items() if len(run) > 1 and f >= least}
        gone = {run[i:i + k] for run, f in frequent.items() for k in range(2, len(run)) for i in range(len(run) - k + 1)
                if 100 * f >= absorbed * found[run[i:i + k]]}
        rows = []
        for run in frequent.keys() - gone:
            score, k = min((1000 * found[run] * total // (found[run[:k]] * found[run[k:]]), k) for k in range(1, len(run)))
            rows.append((-score, -found[run], " ".join(run).encode(), found[run[:k]], found[run[k:]]))
        want += [(lang, i, run.decode(), -a, left, right, total, -score)
                 for i, (score, a, run, left, right) in enumerate(sorted(rows)[:40], 1)]
    got = phrases.mine_phrases(docs, longest, least, absorbed, most=40).collect()
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 20
    assert phrases.mine_phrases(no_docs).count() == 0
