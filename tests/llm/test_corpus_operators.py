"""The corpus operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vaxlake.llm import (exact_dedup, html_samples, html_text, language_id, line_dedup, lm_scoring, mixing, nearest,
                         packing, preferences, simhash)

WORDS = {"en": "the of and that with from this have which were".split(),
         "de": "der die und nicht sich werden einer wurde auch zwischen".split()}


def sentences(seed, n, lang="en", low=5, high=60):
    rng = random.Random(seed)
    return [" ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", str(rng.randint(0, 99))])
                     for _ in range(rng.randint(low, high))) for _ in range(n)]


def test_budgets_pass_the_excess_on_by_weight():
    got = mixing.word_budgets({"a": 100, "b": 1000, "c": 1000}, {"a": 3, "b": 1, "c": 2})
    rest = 1.5 * 2100 - 200
    assert got == pytest.approx({"a": 200, "b": rest / 3, "c": 2000} if rest * 2 / 3 > 2000 else
                                {"a": 200, "b": rest / 3, "c": rest * 2 / 3})
    assert sum(got.values()) == pytest.approx(1.5 * 2100)


def test_each_source_meets_its_target(documents):
    texts = sentences(1, 900)
    docs = documents([(i, t, "en", "hot" if i % 3 else f"s{i % 5}") for i, t in enumerate(texts)])
    sized = mixing.keyed_sizes(docs)
    cuts = {r["source_key"]: r for r in mixing.source_cuts(sized).collect()}
    taken = Counter()
    for r in mixing.mix_documents(docs).collect():
        taken["=" + r["source"]] += len(r["text"].split())
    for key, cut in cuts.items():
        assert abs(taken[key] - cut["target"]) <= 30
    copies = Counter(r["doc_id"] for r in mixing.mix_documents(docs).collect())
    assert max(copies.values()) <= 2


def test_equal_texts_keep_the_longest_original(spark, documents):
    rows = [(5, "a b", "en", "s"), (2, "ab", "en", "s"), (3, "a\tb", "en", "s"), (9, "ac", "en", "s"),
            (7, None, "en", "s"), (6, " ", "en", "s")] + [(100 + i, "x y", "en", "s") for i in range(600)]
    got = {r["doc_id"]: r for r in exact_dedup.duplicate_groups(documents(rows)).collect()}
    assert [got[i]["keep_id"] for i in (5, 2, 3, 9, 7, 6)] == [3, 3, 3, 9, 6, 6]
    assert got[2]["group_size"] == 3 and got[3]["kept"] and not got[5]["kept"]
    assert {(got[i]["keep_id"], got[i]["group_size"]) for i in range(100, 700)} == {(100, 600)}


def test_boilerplate_stays_once(documents):
    rows = [(i, f"own line {i}\nAll rights reserved \n\nend {i}", "en", f"s{i % 12}") for i in range(40)]
    rows += [(100 + i, f"shared by few\n{i}", "en", f"s{i % 4}") for i in range(40)]
    got = {r["doc_id"]: r for r in line_dedup.without_boilerplate(documents(rows)).collect()}
    assert got[0]["text"] == rows[0][1] and got[0]["lines_removed"] == 0
    assert all(got[i]["text"] == f"own line {i}\n\nend {i}" for i in range(1, 40))
    assert all(got[100 + i]["text"] == f"shared by few\n{i}" for i in range(40))


def test_very_long_texts_lose_their_boilerplate_in_linear_time(documents):
    shared = [f"shared line {i}" for i in range(100_000)]
    rows = [(i, "\n".join([f"own {i}", *shared, "", "end"]), "en", f"s{i}") for i in range(12)]
    started = time.monotonic()
    got = {r["doc_id"]: r for r in line_dedup.without_boilerplate(documents(rows)).collect()}
    assert got[0]["text"] == rows[0][1] and all(got[i]["text"] == f"own {i}\n" for i in range(1, 12))
    assert time.monotonic() - started < 60


def test_packing_returns_every_token_once(documents):
    texts = sentences(2, 120, high=900) + ["a  b", " x", "don't  stop", "日本 語", ""]
    texts += ["<|endoftext|>", "one  <|endoftext|> two<|endoftext|><|endoftext|>\n", "word <|endoftext|>" * 1500, "<|endoftext|"]
    texts += ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "<|endoftext|>" + " \t" * 300_000]
    rows = packing.pack_documents(documents([(i, t, "en", "s") for i, t in enumerate(texts)]),
                                  packing.default_vocabulary()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= 1.05 * sum(r["length"] for r in rows) / 2048 + 1


def test_patterns_place_every_item():
    rng = np.random.default_rng(4)
    counts = Counter(rng.integers(1, 257, 3000).tolist())
    placed = Counter()
    for items, times in packing.cutting_patterns(counts):
        assert sum(size * n for size, n in items.items()) <= 256
        for size, n in items.items():
            placed[size] += n * times
    assert placed == counts


def test_languages_of_held_out_texts(documents):
    rows = [(2 * i + j, t, lang if i % 4 else None, "s") for j, lang in enumerate(WORDS)
            for i, t in enumerate(sentences(j, 150, lang))]
    got = language_id.identify_languages(documents(rows), F.col("lang").isNotNull()).collect()
    right = [r["lang_pred"] == list(WORDS)[r["doc_id"] % 2] for r in got if r["lang"] is None]
    assert len(right) > 50 and sum(right) / len(right) > 0.95


def test_article_text_of_held_out_layouts():
    labeller = html_text.trained_labeller(html_samples.labelled_pages(250))
    right = []
    for html, labels in (html_samples.PageWriter(seed).page() for seed in range(1000, 1100)):
        blocks = html_text.leaf_blocks(html)
        assert len(blocks) == len(labels)
        right += [a == b for a, b in zip(labeller.label([f for _, f in blocks]), labels)]
    assert sum(right) / len(right) > 0.97


def test_article_text_decodes_references_and_joins_blocks():
    page = ("<nav><a href=/>Home</a></nav><article><h1>A&amp;B</h1><p>One\n two&nbsp;<b>three</b><br>four"
            "<script>var x='</p>';</script><p>Unclosed &copy; text of the article goes on here.</article><footer>&copy; Us</footer>")
    labeller = html_text.trained_labeller(html_samples.labelled_pages(250))
    assert html_text.extract_text(page, labeller) == (
        "A&B\nOne two three four\nUnclosed © text of the article goes on here.")
    assert html_text.extract_text(None, labeller) == html_text.extract_text("", labeller) == ""


@pytest.mark.parametrize("start", ["<body><article>", "<article>", "</head><body><article>", "<head><body><article>"])
def test_article_text_of_pages_that_leave_out_head_and_body_tags(start):
    head = "<html><head><meta charset=utf-8><title>Name</title><noscript><img src=x>No script</noscript><style>p {}</style>\n"
    labeller = html_text.trained_labeller(html_samples.labelled_pages(250))
    page = head + start + "<h1>Title</h1><p>The text of the article goes on here.</article><footer>&copy; Us</footer>"
    assert html_text.extract_text(page, labeller) == "Title\nThe text of the article goes on here."
    assert [text for text, _ in html_text.leaf_blocks(head + "Bare text<p>and more")] == ["Bare text", "and more"]


def test_fingerprint_groups_match_brute_force(documents):
    texts = sentences(6, 60, high=200)
    texts += [t + " end" for t in texts[:30]] + [t.upper() for t in texts[:30]] + ["", None, "one", "two words"]
    got = simhash.near_duplicates(documents([(i, t, "en", "s") for i, t in enumerate(texts)])).collect()
    marks = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            group[a] = min(group[b] for b in range(len(texts)) if (marks[a] ^ marks[b]).bit_count() <= 4)
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in got} == {
        i: (marks[i], group[i]) for i in range(len(texts))}


def test_dense_and_sparse_buckets_find_the_same_groups():
    """One crowded bucket, grown outwards, connects what comparing all pairs connects."""
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(5)]
    bits = np.array(sorted({c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(60)}),
                    np.uint64)
    links = simhash.near_links(np.zeros(len(bits), np.int64), bits, 4).to_pylist()
    near = {(int(a), int(b)) for a in bits.view(np.int64) for b in bits.view(np.int64)
            if (int(a) ^ int(b)) & (2 ** 64 - 1) and ((int(a) ^ int(b)) & (2 ** 64 - 1)).bit_count() <= 4}

    def groups(pairs):
        root = {int(b): int(b) for b in bits.view(np.int64)}
        for _ in range(len(bits)):
            before = dict(root)
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
            if root == before:
                return root
    assert groups([(r["a"], r["b"]) for r in links]) == groups(near)


def test_crowded_buckets_are_split_and_lose_no_near_pair(spark):
    """All fingerprints agree in their lowest 22 bits, so that one bucket would hold them all."""
    rng = random.Random(12)
    centres = [rng.getrandbits(42) << 22 | 5 for _ in range(1500)]
    bits = {c ^ sum(1 << b for b in rng.sample(range(22, 64), n)) for c in centres for n in (0, 4)}
    values = np.array(sorted(bits), np.uint64)
    classes = spark.createDataFrame([(int(b),) for b in values.view(np.int64)], "bits long")
    buckets = defaultdict(set)
    for r in simhash.fingerprint_buckets(classes, 4, largest=200).collect():
        buckets[r["key"]].add(r["bits"] % 2 ** 64)
    assert max(map(len, buckets.values())) <= 200
    keys = defaultdict(set)
    for key, members in buckets.items():
        for b in members:
            keys[b].add(key)
    near = [(a, int(b)) for a in bits for b in values[np.bitwise_count(values ^ np.uint64(a)) <= 4]]
    assert len(near) >= 6000 and all(keys[a] & keys[b] for a, b in near)


def test_preferences_share_one_prompt(spark):
    """The turns are made up for this test."""
    turns = "conv_id long, turn long, role string, text string"
    chosen = spark.createDataFrame([(1, 1, "assistant", "yes"), (1, 0, "user", "hi"), (1, 0, "user", "hi"),
                                    (1, 2, None, "why"), (1, 3, "assistant", "because"), (2, 0, "user", None)], turns)
    rejected = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "no"), (2, 0, "user", "")], turns)
    one, two = preferences.preference_examples(chosen, rejected).orderBy("conv_id").collect()
    assert one["prompt"] == "<|user|>\nhi<|end|>\n" and one["rejected"] == "<|assistant|>\nno<|end|>\n"
    assert [one["chosen"][s["start"]:s["end"]] for s in one["chosen_spans"]] == ["yes<|end|>", "because<|end|>"]
    assert (two["prompt_turns"], two["chosen"], two["rejected"], two["chosen_spans"]) == (1, "", "", [])


def test_long_conversations_and_missing_sides(spark):
    """The turns are made up for this test."""
    turns = "conv_id long, turn long, role string, text string"
    n = 10_000
    long = [(1, i, "assistant" if i % 2 else "user", f"turn é{i}") for i in range(n)]
    chosen = spark.createDataFrame(long + [(2, 0, "user", "only here"), (None, 0, "user", "no id")], turns)
    rejected = spark.createDataFrame([(c, i, r, t + "!" if i == 3 else t) for c, i, r, t in long], turns)
    clashing = chosen.selectExpr("*", "1 as prompt", "2 as before", "'x' as chosen")
    started = time.monotonic()
    row, = preferences.preference_examples(clashing, rejected).collect()
    assert time.monotonic() - started < 60
    assert row["prompt_turns"] == 3 and row["prompt"].count("<|end|>") == 3
    for side, mark in (("chosen", ""), ("rejected", "!")):
        answers = [row[side][s["start"]:s["end"]] for s in row[f"{side}_spans"]]
        assert answers == [f"turn é{i}{mark if i == 3 else ''}<|end|>" for i in range(3, n, 2)]
    assert preferences.preference_examples(chosen.limit(0), rejected).collect() == []


def test_language_model_scores(documents):
    """Every word is followed by its own second word, which only the word-pair estimate can use."""
    texts = [" ".join(f"{w} {w[::-1]}x" for w in t.split()) for t in sentences(9, 200)]
    docs = documents([(i, t, "en", "s") for i, t in enumerate(texts)])
    got = {r["doc_id"]: r for r in lm_scoring.score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    counts = Counter(w for i, t in enumerate(texts) if i % 5 for w in [*t.split(), "</s>"])
    total, types = sum(counts.values()), len(counts)
    held = [i for i in range(200) if i % 5 == 0]
    for i in held:
        tokens = [*texts[i].split(), "</s>"]
        assert (got[i]["n_tokens"], got[i]["train_tokens"]) == (len(tokens), total)
        assert got[i]["n_known"] == sum(counts[w] > 0 for w in tokens)
        assert got[i]["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / (total + types + 1)) for w in tokens))
    assert sum(got[i]["score"] for i in held) > sum(got[i]["base_score"] for i in held)


def test_recall_of_nearest_neighbours(spark):
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(1200, 24)) * rng.uniform(0.5, 2, (1200, 1))
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] + [1.0] * 23), (5004, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 1200, 20))
    hits = 0
    for q, rows in found.items():
        scores = vectors @ vectors[q]
        assert [s for _, s in rows] == pytest.approx([scores[i] for i, _ in rows])
        scores[q] = -np.inf
        hits += len({i for i, _ in rows} & set(np.argsort(-scores)[:20].tolist()))
    assert hits / (20 * len(found)) >= 0.9


@pytest.mark.parametrize("shortest", [1, 0.25])
def test_recall_when_only_a_small_share_is_verified(spark, shortest):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(20_000, 64))
    vectors *= rng.uniform(shortest, 1, (20_000, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect():
        found[r["query_id"]].add(r["vec_id"])
    scores = vectors[::100] @ vectors.T
    scores[np.arange(200), np.arange(0, 20_000, 100)] = -np.inf
    hits = sum(len(found[100 * i] & set(np.argsort(-row)[:20].tolist())) for i, row in enumerate(scores))
    assert hits / (20 * 200) >= 0.9


OPERATORS = {
    "mix": mixing.mix_documents,
    "exact": exact_dedup.duplicate_groups,
    "lines": line_dedup.without_boilerplate,
    "pack": lambda d: packing.pack_documents(d, packing.default_vocabulary()),
    "language": lambda d: language_id.identify_languages(d, F.lit(True)),
    "near": simhash.near_duplicates,
    "model": lambda d: lm_scoring.score_texts(d, F.lit(True)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(name, edge_documents, no_documents):
    rows = OPERATORS[name](edge_documents).collect()
    if name == "mix":
        assert rows
    elif name == "pack":
        assert {r["doc_id"] for r in rows} == set(range(8))
    else:
        assert Counter(r["doc_id"] for r in rows) == Counter([*range(8), *range(5)])
    assert OPERATORS[name](no_documents).collect() == []


def test_operators_do_not_depend_on_other_packages_importing_them():
    package = os.path.dirname(os.path.dirname(mixing.__file__))
    for folder, _, files in os.walk(package):
        if os.path.basename(folder) != "llm":
            for f in files:
                if f.endswith(".py"):
                    with open(os.path.join(folder, f), encoding="utf-8") as source:
                        assert not re.search(r"vaxlake\.llm|from \.+llm", source.read())


def test_main_text_of_a_page_with_very_many_unclosed_elements():
    labeller = html_text.trained_labeller(html_samples.labelled_pages(60))
    page = "<article><h1>Title</h1>" + "<b>word<h2>part</i>" * 20_000
    assert html_text.extract_text(page, labeller).count("part") == 20_000
