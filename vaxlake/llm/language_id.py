"""Language identification with a convolutional network over bytes.

Filters of several widths slide over windows of a fixed number of bytes;
each keeps its strongest response in the window, and a softmax layer turns
those into language probabilities. The network is trained in numpy on a
bounded sample of labelled text and applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from vaxlake.llm.shared import crc_bucket, documents, text_slices

WINDOW = 256
EMBEDDING = 6
FILTERS_PER_WIDTH = {2: 8, 3: 8, 4: 8}
SAMPLED_PER_LANGUAGE = 800
# The sample of a language is drawn in this many independent parts, so that no task ranks all of its rows.
SAMPLE_PARTS = 80
EXCERPTS = 3
EXCERPT_CHARS = 240
UNKNOWN = "und"
MIN_SCORE = 0.35


@dataclass
class ByteNetwork:
    languages: list[str]
    embedding: np.ndarray
    kernel: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def columns(self, windows: np.ndarray) -> np.ndarray:
        """The embedded bytes under the widest filter at each position: (windows, positions, features)."""
        widest = max(FILTERS_PER_WIDTH)
        embedded = self.embedding[windows]
        return np.concatenate([embedded[:, i:WINDOW - widest + 1 + i] for i in range(widest)], axis=2)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = []
        for at in range(0, len(windows), 256):
            columns = self.columns(windows[at:at + 256])
            responses = (columns.reshape(-1, columns.shape[2]) @ self.kernel).reshape(*columns.shape[:2], -1)
            pooled = np.maximum(responses.max(axis=1) + self.bias, 0)
            logits = pooled @ self.output + self.output_bias
            logits -= logits.max(axis=1, keepdims=True)
            parts.append(logits - np.log(np.exp(logits).sum(axis=1, keepdims=True)))
        return np.concatenate(parts)


def byte_windows(text: str) -> np.ndarray:
    """All bytes of the lower-cased text in rows of ``WINDOW`` bytes, the last row padded with zeros."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    padded = np.zeros(-(-len(data) // WINDOW) * WINDOW, np.uint8)
    padded[:len(data)] = data
    return padded.reshape(-1, WINDOW)


def train(texts: list[str], labels: list[str], epochs: int = 8, batch: int = 64, seed: int = 3) -> ByteNetwork:
    """Fit the network by Adam on one window per text, shortened at random so that short texts are learned too."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    windows = np.stack([byte_windows(t)[0] for t in texts])
    widest, filters = max(FILTERS_PER_WIDTH), sum(FILTERS_PER_WIDTH.values())
    widths = np.repeat(list(FILTERS_PER_WIDTH), list(FILTERS_PER_WIDTH.values()))
    inside = np.repeat(np.arange(widest)[:, None] < widths, EMBEDDING, axis=0).astype(np.float32)
    net = ByteNetwork(languages, *(random.normal(0, s, shape).astype(np.float32) for s, shape in (
        (0.5, (256, EMBEDDING)), (0.3, (widest * EMBEDDING, filters)), (0.01, filters),
        (0.3, (filters, len(languages))), (0.01, len(languages)))))
    net.kernel *= inside
    weights = [net.embedding, net.kernel, net.bias, net.output, net.output_bias]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            x = windows[rows].copy()
            x[np.arange(WINDOW) >= random.integers(12, 2 * WINDOW, len(rows))[:, None]] = 0
            columns = net.columns(x)
            responses = columns @ net.kernel + net.bias
            best = responses.argmax(axis=1)
            pooled = np.maximum(np.take_along_axis(responses, best[:, None], 1)[:, 0], 0)
            logits = pooled @ net.output + net.output_bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = (error @ net.output.T) * (pooled > 0)
            strongest = columns[np.arange(len(rows))[:, None], best]
            to_bytes = np.zeros_like(net.embedding)
            under = x[np.arange(len(rows))[:, None, None], best[..., None] + np.arange(widest)]
            np.add.at(to_bytes, under, (back[..., None] * net.kernel.T).reshape(*back.shape, widest, EMBEDDING))
            gradients = [to_bytes, np.einsum("bf,bfk->kf", back, strongest) * inside, back.sum(axis=0),
                         pooled.T @ error, error.sum(axis=0)]
            step += 1
            for w, g, m, v in zip(weights, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def labelled_excerpts(docs: DataFrame, learn: Column, per_language: int = SAMPLED_PER_LANGUAGE) -> list[tuple]:
    """Text excerpts and languages of at most ``per_language`` random learning rows of each language."""
    drawn = Window.partitionBy("lang", "part").orderBy("draw")
    length = F.greatest(F.char_length("text") - EXCERPT_CHARS, F.lit(1))
    excerpts = F.array(*[F.substring(F.col("text"), F.pmod(F.xxhash64("doc_id", F.lit(i)), length).cast("int") + 1,
                                     F.lit(EXCERPT_CHARS)) for i in range(EXCERPTS)])
    return (docs.where(learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
            .select("lang", excerpts.alias("excerpts"), F.xxhash64(F.lit(29), "doc_id").alias("draw"))
            .withColumn("part", F.pmod("draw", F.lit(SAMPLE_PARTS)))
            .withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= per_language // SAMPLE_PARTS)
            .select("lang", F.explode("excerpts").alias("excerpt")).where(F.col("excerpt").rlike(r"\p{L}"))
            .orderBy("lang", F.xxhash64("excerpt")).collect())


def identify_languages(docs: DataFrame, learn: Column, per_language: int = SAMPLED_PER_LANGUAGE) -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``, from the text alone.

    The network learns from the rows where ``learn`` holds and ``lang`` is
    known. The windows' log-probabilities are averaged over the whole text.
    Texts that are NULL or have no letter are ``und`` with score 0, as are
    all texts if there is nothing to learn from. Existing columns with the
    names of the results are replaced.
    """
    sample = labelled_excerpts(docs, learn, per_language)
    model = train([r["excerpt"] for r in sample], [r["lang"] for r in sample]) if sample else None
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    source = docs.select(*[f"`{c}`" for c in kept])
    schema = source.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found, windows = [(UNKNOWN, 0.0)] * batch.num_rows, []
            for i, text in enumerate(batch.column("text").to_pylist()):
                if model and text and any(map(str.isalpha, text)):
                    windows.append((i, byte_windows(text)))
            if windows:
                scores = model.log_probabilities(np.concatenate([w for _, w in windows]))
                starts = np.cumsum([0, *(len(w) for _, w in windows[:-1])])
                mean = np.add.reduceat(scores, starts) / np.array([[len(w)] for _, w in windows])
                mean = np.exp(mean - mean.max(axis=1, keepdims=True))
                mean /= mean.sum(axis=1, keepdims=True)
                for (i, _), row in zip(windows, mean):
                    found[i] = (model.languages[int(row.argmax())], float(row.max()))
            names, values = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(values, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    return source.mapInArrow(predict, schema)


def languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = documents(spark, base_dir)
    held_out = crc_bucket(F.col("doc_id"), 4) == 2
    return identify_languages(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
