"""Extracting the main text of web pages with a linear-chain conditional random field.

A page becomes a sequence of leaf blocks. Each is described by the tags and
class names above it and by its text, and the field labels the sequence as
article or surroundings; it is trained on labelled pages and decoded by
Viterbi's algorithm.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.llm.html_samples import labelled_pages
from vaxlake.llm.shared import text_slices
from vaxlake.sources.tables import read_table

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split())
VOID_TAGS = frozenset("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
SILENT_TAGS = frozenset("head iframe noscript object script select style svg template textarea title".split())
# Any other opening tag ends an open head, as does text, because </head> and <body> may be left out.
HEAD_TAGS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# An opening tag ends an open element of these kinds, as their end tags may be left out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}
CONTAINERS = frozenset("article aside body div footer form header main nav ol section table ul".split())

TRAINING_PAGES = 400
EPOCHS = 8
Features = tuple[str, ...]


@lru_cache(16_384)
def element_features(tag: str, descriptions: tuple[str, ...]) -> Features:
    """What an element says about the text below it: its tag and the words of its class, id and role."""
    words = {w for text in descriptions for w in re.findall(r"[a-z]+", text.lower())}
    return (f"in {tag}", *(f"named {w}" for w in sorted(words)))


class BlockReader(HTMLParser):
    """Reads a page into leaf blocks: text with single spaces, and features."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        # How many open elements have each tag and each feature, so that deep pages need no walk up the tree.
        self.tags: Counter[str] = Counter()
        self.above: dict[str, int] = {}
        self.blocks: list[tuple[str, Features]] = []
        self.text: list[str] = []
        self.silent = self.links = self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.features(text)))
        self.text, self.linked = [], 0

    def features(self, text: str) -> Features:
        own = next((tag for tag, _ in reversed(self.open) if tag in BLOCK_TAGS), "none")
        share = self.linked / len(text)
        return (*self.above, f"own {own}", f"length {min(len(text).bit_length(), 10)}",
                f"links {0 if share < 0.1 else 1 if share < 0.6 else 2}", f"sentence {text[-1] in '.!?…。'}",
                f"sign {text[0] in '©®'}", "any")

    def close_through(self, at: int) -> None:
        for tag, names in self.open[at:]:
            self.tags[tag] -= 1
            for name in names:
                self.above[name] -= 1
                if not self.above[name]:
                    del self.above[name]
            self.silent -= tag in SILENT_TAGS
            self.links -= tag == "a"
        del self.open[at:]

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.close_through(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in HEAD_TAGS:
            self.end_head()
        if tag in BLOCK_TAGS:
            self.end_block()
            closed = ENDS.get(tag, {"p"})
            for at in range(len(self.open) - 1, -1, -1) if any(map(self.tags.get, closed)) else ():
                if self.open[at][0] in closed:
                    self.close_through(at)
                    break
                if self.open[at][0] in CONTAINERS:
                    break
        elif tag == "br":
            self.text.append(" ")
        if tag not in VOID_TAGS:
            names = element_features(tag, tuple([v for name, v in attrs if name in ("class", "id", "role") and v]))
            self.open.append((tag, names))
            self.tags[tag] += 1
            for name in names:
                self.above[name] = self.above.get(name, 0) + 1
            self.silent += tag in SILENT_TAGS
            self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1) if self.tags.get(tag) else ():
            if self.open[at][0] == tag:
                self.close_through(at)
                return
            if tag not in CONTAINERS and self.open[at][0] in CONTAINERS:
                return

    def handle_data(self, data: str) -> None:
        if self.silent and not data.isspace():
            self.end_head()
        if not self.silent:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def leaf_blocks(html: str) -> list[tuple[str, Features]]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


def log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


class BlockLabeller:
    """A two-label linear chain: one weight per feature for the article, and one per change of label."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = defaultdict(float)
        self.change = [[0.0, 0.0], [0.0, 0.0]]

    def scores(self, blocks: list[Features]) -> list[float]:
        weights = self.weights
        return [sum(weights[f] for f in features if f in weights) for features in blocks]

    def learn(self, blocks: list[Features], labels: list[bool], rate: float) -> None:
        """One gradient step on the log-likelihood of a page's labels, by the forward-backward algorithm."""
        main, change, n = self.scores(blocks), self.change, len(blocks)
        forward, backward = [(0.0, main[0])], [(0.0, 0.0)]
        for i in range(1, n):
            a, b = forward[-1]
            forward.append((log_sum(a + change[0][0], b + change[1][0]),
                            log_sum(a + change[0][1], b + change[1][1]) + main[i]))
        for i in range(n - 1, 0, -1):
            a, b = backward[-1][0], backward[-1][1] + main[i]
            backward.append((log_sum(change[0][0] + a, change[0][1] + b), log_sum(change[1][0] + a, change[1][1] + b)))
        backward.reverse()
        total = log_sum(*forward[-1])
        step = [[0.0, 0.0], [0.0, 0.0]]
        for i, (features, label) in enumerate(zip(blocks, labels)):
            wrong = label - math.exp(forward[i][1] + backward[i][1] - total)
            for f in features:
                self.weights[f] += rate * (wrong - 1e-4 * self.weights[f])
            if i:
                step[labels[i - 1]][label] += 1
                for a in (0, 1):
                    for b in (0, 1):
                        step[a][b] -= math.exp(forward[i - 1][a] + change[a][b] + b * main[i] + backward[i][b] - total)
        self.change = [[change[a][b] + rate * step[a][b] for b in (0, 1)] for a in (0, 1)]

    def label(self, blocks: list[Features]) -> list[bool]:
        """The most probable labels of the whole page."""
        other, main, back = 0.0, 0.0, []
        for i, score in enumerate(self.scores(blocks)):
            if i:
                (oo, om), (mo, mm) = self.change
                back.append((other + oo < main + mo, other + om < main + mm))
                other, main = max(other + oo, main + mo), max(other + om, main + mm)
            main += score
        labels = [main > other] if blocks else []
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def trained_labeller(pages: list[tuple[str, list[bool]]], epochs: int = EPOCHS) -> BlockLabeller:
    """Fit the field to pages given with the label of each of their text blocks."""
    labeller = BlockLabeller()
    read = [([features for _, features in leaf_blocks(html)], labels) for html, labels in pages]
    for epoch in range(epochs):
        for blocks, labels in read:
            labeller.learn(blocks, labels, 0.2 / (1 + epoch))
    return labeller


def extract_text(html: str | None, labeller: BlockLabeller) -> str:
    blocks = leaf_blocks(html or "")
    return "\n".join(text for (text, _), main in zip(blocks, labeller.label([f for _, f in blocks])) if main)


def main_texts(pages: DataFrame, training: list[tuple[str, list[bool]]] | None = None) -> DataFrame:
    """``page_id``, ``url`` and the main text of every page, its blocks joined by newlines.

    ``training`` holds pages with block labels; without it the built-in
    sample layouts are used. Pages that are NULL, empty or hold no article
    give an empty text. Other columns are ignored.
    """
    labeller = trained_labeller(training or labelled_pages(TRAINING_PAGES))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [extract_text(html, labeller) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string")


def main_texts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_texts(read_table(spark, base_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
