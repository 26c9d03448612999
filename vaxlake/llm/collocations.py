"""Mining collocations: word sequences that occur more often than their parts suggest.

Every phrase is the beginning of a window of up to five words, so counting
windows counts the phrases of all lengths. Words get numbers, and each task
counts its windows in a HAT-trie: hash containers under a shallow trie of word
numbers, where a container that grows too large bursts into one per next word.
When a trie is full, its largest subtrees are spilled as a sorted run. The runs
are then cut at common splitters and merged, one range of prefixes per task.

Words that are too rare to be part of any result break a window. That loses no
phrase, since no phrase is more frequent than its rarest word.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxlake.llm.lm_scoring import packed, unpacked
from vaxlake.llm.shared import checkpointed, documents, shuffle_width, text_slices, written

LONGEST = 5
MIN_COUNT = 100
KEPT_PER_LANGUAGE = 2_000
NO_LANGUAGE = "und"
LANGUAGE_PARTS = 64

BLOCK_WORDS = 1_000_000
# A phrase ends at these characters; '.' then stands for all of them, as it can't be part of a word.
BREAK = b"."
TEXT_TABLE = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", BREAK * 9 + b" ")

WORD_BYTES = 8
WINDOW_BYTES = WORD_BYTES * LONGEST
# Windows in one hash container, in the trie of a task, and in one merged range.
CONTAINER_WINDOWS = 16_384
TRIE_WINDOWS = 1_000_000
RANGE_WINDOWS = 2_000_000
# Entries of block vocabularies that are numbered in one task.
PART_ENTRIES = 1_000_000
# Words whose windows are built at once.
SLICE_WORDS = 1_000_000
# Splitters come from this many blocks, or this share of them if that is more.
SAMPLED_BLOCKS, SAMPLED_SHARE = 16, 0.03
MARKS_PER_RANGE = 50

BLOCK = "block long, body binary, langs array<string>, words array<string>, counts array<long>"
ENTRIES = "part int, block long, langs array<string>, sizes array<int>, words binary, numbers binary, counts binary"
NUMBERED = "block long, numbers array<int>, ids array<long>, frequent array<struct<lang string, word string, count long, id long>>"
PIECE = "part int, windows binary, counts binary"
PHRASE = "ids array<long>, count long"


class Numbers(dict):
    """Numbers of one language's words, given as they are first asked for; all languages of a block share ``names``."""

    def __init__(self, lang: str, names: list[tuple[str, bytes]]):
        super().__init__({BREAK: 0})
        self.lang, self.names = lang, names

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.names)
        self.names.append((self.lang, word))
        return number


class WordBlock:
    """Texts as word numbers of the block's own vocabulary; 0 ends a piece of text."""

    def __init__(self):
        self.numbers: dict[str, Numbers] = {}
        self.names: list[tuple[str, bytes]] = [("", b"")]
        self.body: list[np.ndarray] = []
        self.size = 0

    def add(self, lang: str, text: bytes) -> None:
        words = text.lower().translate(TEXT_TABLE).replace(BREAK, b" . ").split() + [BREAK]
        if lang not in self.numbers:
            self.numbers[lang] = Numbers(lang, self.names)
        self.body.append(np.fromiter(map(self.numbers[lang].__getitem__, words), np.uint32, len(words)))
        self.size += len(words)

    def row(self, number: int) -> pa.RecordBatch:
        body = np.concatenate(self.body)
        counts = np.bincount(body, minlength=len(self.names))[1:]
        langs, words = zip(*self.names[1:]) if len(self.names) > 1 else ((), ())
        return pa.RecordBatch.from_arrays([
            pa.array([number], pa.int64()), pa.array([packed(body)], pa.binary()), pa.array([langs], pa.list_(pa.string())),
            pa.array([[w.decode() for w in words]], pa.list_(pa.string())), pa.array([counts], pa.list_(pa.int64()))],
            ["block", "body", "langs", "words", "counts"])


def word_blocks(docs: DataFrame) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block = TaskContext.get().partitionId() << 32, WordBlock()
        for batch in text_slices(batches, "text"):
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                block.add(lang, text)
                if block.size >= BLOCK_WORDS:
                    yield block.row(number)
                    number, block = number + 1, WordBlock()
        if block.size:
            yield block.row(number)

    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(encode, BLOCK)


def dealt_entries(blocks: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The vocabulary of each block, cut into ``parts`` by the hash of the word; a part has its words by language."""
    for batch in blocks:
        for block, langs, words, counts in zip(*(batch.column(c) for c in ("block", "langs", "words", "counts"))):
            langs, words = langs.values.dictionary_encode(), np.array(words.values.to_pylist(), object)
            counts, lang = counts.values.to_numpy(), langs.indices.to_numpy()
            part = (pd.util.hash_array(words, categorize=False) % parts).astype(np.int32)
            order = np.lexsort((lang, part))
            rows = []
            for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                if len(own):
                    found, sizes = np.unique(lang[own], return_counts=True)
                    rows.append((part[own[0]], block.as_py(), langs.dictionary.take(pa.array(found)).to_pylist(), sizes.tolist(),
                                 zstandard.compress(" ".join(words[own]).encode(), 1), packed((own + 1).astype(np.uint32)), packed(counts[own])))
            if rows:
                kinds = (pa.int32(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                 ["part", "block", "langs", "sizes", "words", "numbers", "counts"])


def numbered_entries(entries: pa.Table, parts: int, min_count: int) -> pa.Table:
    """Corpus numbers for the frequent words of one part, and for each block which of its words have them.

    More frequent words get smaller numbers, so that most windows pack well.
    """
    names: list[tuple[str, bytes]] = [("", b"")]
    known: dict[str, Numbers] = {}
    blocks = []
    for entry in entries.select(["block", "langs", "sizes", "words", "numbers", "counts"]).to_batches(max_chunksize=1_000):
        for block, langs, sizes, words, numbers, counts in zip(*(c.to_pylist() for c in entry.columns)):
            words = iter(zstandard.decompress(words).split(b" "))
            places = np.concatenate([np.fromiter(map(known.setdefault(lang, Numbers(lang, names)).__getitem__, islice(words, size)), np.int64, size)
                                     for lang, size in zip(langs, sizes)])
            blocks.append((block, unpacked(numbers, np.uint32), places, unpacked(counts, np.int64)))
    totals = np.zeros(len(names), np.int64)
    for _, _, places, counts in blocks:
        totals[places] += counts
    frequent = np.argsort(-totals, kind="stable")[:np.count_nonzero(totals >= min_count)]
    ids = np.zeros(len(names), np.int64)
    ids[frequent] = np.arange(len(frequent)) * parts + entries["part"][0].as_py() + 1
    rows = [(None, None, None, [{"lang": names[i][0], "word": names[i][1].decode(), "count": totals[i], "id": ids[i]} for i in frequent])]
    rows += [(block, numbers[ids[places] > 0].astype(np.int32), ids[places][ids[places] > 0], None) for block, numbers, places, _ in blocks]
    entry = pa.struct([("lang", pa.string()), ("word", pa.string()), ("count", pa.int64()), ("id", pa.int64())])
    kinds = (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(entry))
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["block", "numbers", "ids", "frequent"])


def numbered_words(blocks: DataFrame, parts: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """The frequent words (lang, word, count, id), and per block the ``number`` and ``id`` of each of its frequent words.

    Whole pieces of vocabularies are shuffled: a word comes once per block, far too often for a row each.
    """
    entries = blocks.select("block", "langs", "words", "counts").mapInArrow(lambda batches: dealt_entries(batches, parts), ENTRIES)
    numbered = written(entries.groupBy("part").applyInArrow(lambda table: numbered_entries(table, parts, min_count), NUMBERED), "frequent-words")
    pairs = lambda x: F.zip_with(x["numbers"], x["ids"], lambda number, id_: F.struct(number.alias("number"), id_.alias("id")))
    by_block = numbered.where(F.col("block").isNotNull()).groupBy("block").agg(F.collect_list(F.struct("numbers", "ids")).alias("pieces"))
    return (numbered.where(F.col("block").isNull()).select(F.explode("frequent").alias("entry")).select("entry.*"),
            by_block.select("block", F.flatten(F.transform("pieces", pairs)).alias("ids")))


class PhraseTrie:
    """Counts of word windows (word numbers of ``WORD_BYTES`` each, big-endian) in containers by prefix."""

    def __init__(self, container_windows: int = CONTAINER_WINDOWS):
        self.container_windows = container_windows
        self.containers: dict[bytes, Counter] = {}
        self.burst: set[bytes] = set()
        self.size = 0

    def add(self, prefix: bytes, windows: list[bytes]) -> None:
        """Count windows that all begin with ``prefix``."""
        if prefix in self.burst:
            by_next_word = defaultdict(list)
            for window in windows:
                by_next_word[window[:len(prefix) + WORD_BYTES]].append(window)
            for longer, group in by_next_word.items():
                self.add(longer, group)
            return
        container = self.containers.setdefault(prefix, Counter())
        before = len(container)
        container.update(windows)
        self.size += len(container) - before
        if len(container) > self.container_windows:
            self.split(prefix)

    def split(self, prefix: bytes) -> None:
        """Burst a container; it never has the full depth, where a container holds one window."""
        self.burst.add(prefix)
        for window, count in self.containers.pop(prefix).items():
            self.containers.setdefault(window[:len(prefix) + WORD_BYTES], Counter())[window] = count

    def spill(self, share: float = 1.0) -> tuple[list[bytes], list[int]]:
        """Take out the largest subtrees, at least ``share`` of all windows, as one sorted run of windows and counts."""
        subtrees = Counter()
        for prefix, container in self.containers.items():
            subtrees[prefix[:WORD_BYTES]] += len(container)
        taken, roots = 0, set()
        for root, size in subtrees.most_common():
            if taken >= share * self.size:
                break
            roots.add(root)
            taken += size
        windows, counts = [], []
        for prefix in sorted(p for p in self.containers if p[:WORD_BYTES] in roots):
            container = self.containers.pop(prefix)
            ordered = sorted(container)
            windows += ordered
            counts += map(container.__getitem__, ordered)
        self.burst = {p for p in self.burst if p[:WORD_BYTES] not in roots}
        self.size -= taken
        return windows, counts


def windows_of(stream: np.ndarray, begin: int, end: int) -> Iterator[tuple[bytes, list[bytes]]]:
    """The windows of two words or more that start from ``begin`` to ``end``, by their first word.

    In the stream of word numbers, 0 is a break.
    """
    stream = np.concatenate([stream[begin:end + LONGEST - 1], np.zeros(LONGEST, np.uint64)])
    starts = np.flatnonzero((stream[:-1] != 0) & (stream[1:] != 0))
    starts = starts[starts < end - begin]
    starts = starts[np.argsort(stream[starts], kind="stable")]
    columns = [stream[starts]]
    for i in range(1, LONGEST):
        columns.append(np.where(columns[-1] != 0, stream[starts + i], 0))
    windows = np.stack(columns, axis=1).astype(">u8").view(f"V{WINDOW_BYTES}").ravel().tolist()
    edges = [0, *(np.flatnonzero(np.diff(columns[0])) + 1).tolist(), len(windows)]
    return ((windows[a][:WORD_BYTES], windows[a:b]) for a, b in zip(edges, edges[1:]) if b > a)


def packed_windows(windows: np.ndarray) -> bytes:
    """Windows with the first bytes of all together, then the second ones and so on; most of these are alike."""
    return packed(np.ascontiguousarray(windows.view(np.uint8).reshape(-1, WINDOW_BYTES).T))


def unpacked_windows(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(unpacked(data, np.uint8).reshape(WINDOW_BYTES, -1).T).view(">u8")


def sorted_runs(blocks: Iterator[pa.RecordBatch], trie_windows: int) -> Iterator[tuple[list[bytes], list[int]]]:
    """Counts of all windows in ``blocks`` as sorted runs.

    A block has its ``body`` and ``ids``, the corpus number of each of its words that is frequent.
    """
    trie = PhraseTrie()
    for batch in blocks:
        for packed_body, known in zip(batch.column("body"), batch.column("ids")):
            body = unpacked(packed_body.as_py(), np.uint32)
            ids = np.zeros(int(body.max()) + 1, np.uint64)
            ids[known.values.field("number").to_numpy()] = known.values.field("id").to_numpy()
            stream = ids[body]
            for at in range(0, len(stream), SLICE_WORDS):
                for first_word, windows in windows_of(stream, at, at + SLICE_WORDS):
                    trie.add(first_word, windows)
                if trie.size >= trie_windows:
                    yield trie.spill(0.5)
    if trie.size:
        yield trie.spill()


def range_splitters(blocks: DataFrame, n_words: int, ranges: int) -> np.ndarray:
    """Windows at which the runs are cut, so that the ranges between them are about equally large.

    They come from a sample of the blocks, of which a few windows per range
    reach the driver, as for any range partitioning. The sample only decides
    how the work is dealt out.
    """
    share = min(1.0, max(SAMPLED_BLOCKS / max(blocks.count(), 1), SAMPLED_SHARE))
    every = max(1, int(share * n_words / (MARKS_PER_RANGE * ranges)))

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows, _ in sorted_runs(batches, TRIE_WINDOWS):
            yield pa.RecordBatch.from_arrays([pa.array(windows[every // 2::every], pa.binary())], ["mark"])

    found = blocks.sample(share, seed=3).mapInArrow(marks, "mark binary").collect()
    ordered = np.sort(np.array([bytes(r["mark"]) for r in found], f"S{WINDOW_BYTES}"))
    return np.unique(ordered[np.arange(1, ranges) * len(ordered) // ranges]) if len(ordered) else ordered


def merged_counts(windows: np.ndarray, counts: np.ndarray, min_count: int) -> pa.Table:
    """Phrases that begin the windows of one range, by merging its runs.

    The first and the last phrase of each length may go on in the neighbouring
    ranges, so they are returned whatever their count here.
    """
    order = np.lexsort(windows.T[::-1])
    windows, counts = windows[order], counts[order]
    ids, totals = [], []
    new = np.zeros(len(windows), bool)
    new[0] = True
    new[1:] = windows[1:, 0] != windows[:-1, 0]
    for length in range(2, LONGEST + 1):
        new[1:] |= windows[1:, length - 1] != windows[:-1, length - 1]
        starts = np.flatnonzero(new)
        total = np.add.reduceat(counts, starts)
        kept = total >= min_count
        kept[[0, -1]] = True
        kept &= windows[starts, length - 1] != 0
        ids += windows[starts[kept], :length].tolist()
        totals += total[kept].tolist()
    return pa.table([pa.array(ids, pa.list_(pa.int64())), pa.array(totals, pa.int64())], ["ids", "count"])


def frequent_phrases(blocks: DataFrame, n_words: int, ranges: int, min_count: int = MIN_COUNT, trie_windows: int = TRIE_WINDOWS) -> DataFrame:
    """All sequences of two to ``LONGEST`` words that occur ``min_count`` times, with their counts."""
    splitters = range_splitters(blocks, n_words, ranges)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows, counts in sorted_runs(batches, trie_windows):
            windows, counts = np.array(windows, f"S{WINDOW_BYTES}"), np.array(counts, np.int64)
            edges = [0, *np.searchsorted(windows, splitters).tolist(), len(windows)]
            pieces = [(part, packed_windows(windows[a:b]), packed(counts[a:b])) for part, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), (pa.int32(), pa.binary(), pa.binary()))],
                                             ["part", "windows", "counts"])

    def merge(pieces: pa.Table) -> pa.Table:
        windows = np.concatenate([unpacked_windows(w) for w in pieces["windows"].to_pylist()]).astype(np.int64)
        return merged_counts(windows, np.concatenate([unpacked(c, np.int64) for c in pieces["counts"].to_pylist()]), min_count)

    merged = blocks.mapInArrow(cut, PIECE).groupBy("part").applyInArrow(merge, PHRASE)
    return merged.groupBy("ids").agg(F.sum("count").alias("count")).where(F.col("count") >= min_count)


def spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``lang``, ``words`` and ``count`` of phrases given as word numbers."""
    letters = phrases.select("ids", "count", F.posexplode("ids").alias("place", "id")).join(words.select("id", "lang", "word"), "id")
    return letters.groupBy("ids").agg(
        F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("spelling"),
        F.first("count").alias("count")).select("lang", F.col("spelling.word").alias("words"), "count")


def covered_counts(phrases: DataFrame) -> DataFrame:
    """For each sequence that lies in a longer phrase, the count of the most frequent such phrase."""
    size = F.size("words")
    lengths = F.explode(F.sequence(F.lit(2), size - 1)).alias("length")
    inner = phrases.where(size > 2).select("lang", "words", "count", lengths)
    inner = inner.select("lang", "words", "count", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("at"))
    return inner.groupBy("lang", F.slice("words", F.col("at"), F.col("length")).alias("words")).agg(F.max("count").alias("longer"))


def weakest_cuts(phrases: DataFrame, parts: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with the counts of its two parts and its score, cut where the score is lowest.

    The score compares the phrase's count with what its parts' counts suggest;
    it is computed in decimals, since the products can pass 64 bits.
    """
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    # One language may have most phrases, so its total is copied and they are dealt out.
    totals = totals.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(LANGUAGE_PARTS - 1))))
    first, rest = (parts.select("lang", F.col("words").alias(side), F.col("count").alias(n)) for side, n in (("first", "l"), ("rest", "r")))
    cuts = phrases.select("lang", "words", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = (cuts.withColumn("first", F.slice("words", F.lit(1), F.col("k"))).withColumn("rest", F.slice("words", F.col("k") + 1, F.size("words")))
            .join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
            .withColumn("part", F.pmod(F.xxhash64("words"), F.lit(LANGUAGE_PARTS))).join(totals, ["lang", "part"])
            .withColumns({"top": exact("a") * exact("n") * 1000, "bottom": exact("l") * exact("r")}))
    lowest = cuts.groupBy("lang", "words").agg(F.min(F.struct(F.expr("top div bottom").alias("score"), "k", "a", "l", "r", "n")).alias("cut"))
    return lowest.select("lang", "words", "cut.*")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, kept: int = KEPT_PER_LANGUAGE, cover_percent: int = 100) -> DataFrame:
    """The best-scoring phrases of two to five words of each language, ranked from 1.

    Needs ``text`` and ``lang``; other columns are ignored. A-Z count in lower
    case. Phrases don't reach over ``. , ; : ! ?`` or line ends. A NULL language
    is ``und``; NULL and empty texts have no words; repeated rows count as often
    as they come. ``a`` is the phrase's count, ``l`` and ``r`` those of its
    parts, ``n`` that of all words. A phrase is left out if a longer one around
    it occurs at least ``cover_percent`` as often. Score ties go to the more
    frequent phrase, then to the first in byte order.
    """
    blocks = written(word_blocks(docs), "word-blocks")
    entries = blocks.select(F.explode(F.arrays_zip("langs", "counts")).alias("entry"))
    totals = checkpointed(entries.groupBy(F.col("entry.langs").alias("lang")).agg(F.sum("entry.counts").alias("n"), F.count(F.lit(1)).alias("entries")))
    n_words, n_entries = (n or 0 for n in totals.agg(F.sum("n"), F.sum("entries")).first())
    totals = totals.select("lang", "n")
    width = shuffle_width(docs.sparkSession)
    words, numbered = numbered_words(blocks, max(width, math.ceil(n_entries / PART_ENTRIES)), min_count)
    texts = written(blocks.select("block", "body").join(numbered, "block").select("body", "ids"), "numbered-blocks")
    ranges = max(width, math.ceil(n_words / RANGE_WINDOWS))
    phrases = checkpointed(spelled(frequent_phrases(texts, n_words, ranges, min_count), words))
    parts = phrases.union(words.select("lang", F.array("word"), "count"))
    scored = weakest_cuts(phrases, parts, totals).join(covered_counts(phrases), ["lang", "words"], "left")
    alone = scored.where(F.col("longer").isNull() | (100 * F.col("longer") < cover_percent * F.col("a"))).withColumn("phrase", F.array_join("words", " "))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return alone.withColumn("rank", place.cast("long")).where(F.col("rank") <= kept).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in the documents."""
    return collocations(documents(spark, base_dir))
