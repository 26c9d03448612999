"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vaxlake.llm.collocations import (ENTRIES, PhraseTrie, collocations, dealt_entries, frequent_phrases, numbered_words,
                                       range_splitters, weakest_cuts)
from vaxlake.llm.lm_scoring import packed

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def expected(rows, min_count, kept, cover=100):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        n, frequent = totals[lang], {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        covered = Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    covered[p[i:i + size]] = max(covered[p[i:i + size]], a)
        scored = []
        for p, a in frequent.items():
            if not 100 * covered[p] >= cover * a:
                score, k = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:kept], 1)]
    return out


def texts(seed, n):
    rng = random.Random(seed)
    phrases = ["New York", "as well as", "in the end of all", "é à", "THE the", "a\x1cb", "\x85 x"] + [f"w{i}" for i in range(30)]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "! "]
    return ["".join(rng.choice(phrases) + rng.choice(ends) for _ in range(rng.randint(0, 80))) for _ in range(n)]


@pytest.mark.parametrize("kept, cover", [(2000, 100), (7, 60)])
def test_phrases_match_counting_all_of_them(documents, kept, cover):
    rows = [(i, t, ["en", "de", None, "en"][i % 4], "s") for i, t in enumerate(texts(1, 300))]
    rows += [(900, None, "fr", "s"), (901, "", "fr", "s"), (902, "word " * 30_000, "en", "s")] + rows[:20]
    docs = documents(rows).selectExpr("*", "1 as words", "'x' as phrase", "2 as n", "3 as id", "4 as block", "5 as rank")
    got = collocations(docs, min_count=12, kept=kept, cover_percent=cover)
    assert got.columns == COLUMNS
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected(rows, 12, kept, cover))


def test_products_beyond_64_bits_stay_exact(spark):
    a, left, right, n = 10 ** 12 + 7, 3 * 10 ** 12 + 1, 10 ** 12 + 9, 7 * 10 ** 14 + 3
    phrases = spark.createDataFrame([("en", ["x", "y"], a)], "lang string, words array<string>, count long")
    parts = spark.createDataFrame([("en", ["x"], left), ("en", ["y"], right)], phrases.schema)
    row = weakest_cuts(phrases, parts, spark.createDataFrame([("en", n)], "lang string, n long")).first()
    assert (row["score"], row["k"]) == (1000 * a * n // (left * right), 1)


def test_no_documents(no_documents):
    assert collocations(no_documents).collect() == []


def test_containers_burst_and_subtrees_spill_without_losing_a_window():
    rng, trie, seen, merged = random.Random(5), PhraseTrie(container_windows=8), Counter(), Counter()
    for _ in range(200):
        words = [[1, *(rng.randint(1, 4) for _ in range(4))] if rng.random() < 0.5 else [rng.randint(1, 50), 2, 0, 0, 0] for _ in range(40)]
        windows = [b"".join(w.to_bytes(8, "big") for w in window) for window in words]
        seen.update(windows)
        for first in {w[:8] for w in windows}:
            trie.add(first, [w for w in windows if w[:8] == first])
        assert trie.size == sum(map(len, trie.containers.values()))
        if trie.size > 100:
            run = trie.spill(0.5)
            assert run[0] == sorted(run[0])
            merged.update(dict(zip(*run)))
    assert trie.burst or trie.size < 100
    merged.update(dict(zip(*trie.spill())))
    assert merged == seen and not trie.size and not trie.containers


def test_ranges_that_cut_a_phrase_apart_count_it_whole(spark):
    """One pair of words starts nearly all windows, so that most splitters fall inside its subtree."""
    rng = random.Random(6)
    streams = [[x for _ in range(300) for x in (1, 2, rng.randint(3, 40), rng.randint(3, 40), 0)] for _ in range(20)]
    blocks = spark.createDataFrame([(bytearray(packed(np.array(s, np.uint32))), [(i, i) for i in range(1, 41)]) for s in streams],
                                   "body binary, ids array<struct<number:int,id:long>>")
    counts = Counter(tuple(s[i:i + k]) for s in streams for i in range(len(s)) for k in range(2, 6) if 0 not in s[i:i + k] and i + k <= len(s))
    inside = [w for w in range_splitters(blocks, 30_000, 40).tolist() if w.startswith((1).to_bytes(8, "big") + (2).to_bytes(8, "big"))]
    assert len(inside) > 3
    got = {tuple(r["ids"]): r["count"] for r in frequent_phrases(blocks, 30_000, 40, min_count=20, trie_windows=200).collect()}
    assert got == {p: n for p, n in counts.items() if n >= 20} and got[1, 2] == 6000


def test_frequent_words_of_all_blocks_get_one_number_each(spark):
    vocabularies = {b: {(lang, f"w{i}"): 1 + (i * b) % 7 for i in range(0, 60, b) for lang in ("en", "dé\n", "")[:b]} for b in (1, 2, 3)}
    rows = [(b, *map(list, zip(*((lang, word, n) for (lang, word), n in found.items())))) for b, found in vocabularies.items()]
    blocks = spark.createDataFrame(rows, "block long, langs array<string>, words array<string>, counts array<long>")
    words, numbered = numbered_words(blocks, 5, min_count=6)
    totals = sum((Counter(found) for found in vocabularies.values()), Counter())
    frequent = {(r["lang"], r["word"]): r for r in words.collect()}
    assert {w: r["count"] for w, r in frequent.items()} == {w: n for w, n in totals.items() if n >= 6}
    assert len({r["id"] for r in frequent.values()} - {0}) == len(frequent)
    got = {r["block"]: {x["number"]: x["id"] for x in r["ids"]} for r in numbered.collect()}
    assert got == {b: {i: frequent[w]["id"] for i, w in enumerate(found, 1) if w in frequent} for b, found in vocabularies.items()}
    dealt = blocks.select("block", "langs", "words", "counts").mapInArrow(lambda batches: dealt_entries(batches, 5), ENTRIES)
    assert dealt.count() <= 5 * len(vocabularies)
