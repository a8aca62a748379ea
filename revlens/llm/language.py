"""Language identification with a small byte convolutional network.

A window of bytes passes through filters of several widths; each filter keeps its highest answer
in the window, and a softmax layer turns these into language probabilities.  The network is
trained in numpy on the driver from a bounded sample of labelled texts and applied to every
window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.sampling import fold, labelled_sample
from revlens.llm.tables import table
from revlens.llm.words import keep_rows, slices, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
REACH = max(WIDTHS) - 1
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """Filters (one table of byte weights per offset and width) and the softmax layer above them."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        return cls(languages, [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                   rng.normal(0, 0.2, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
                   np.zeros(len(languages), np.float32))

    def answers(self, windows: np.ndarray) -> list[np.ndarray]:
        """Answers of each width's filters at each place of each window."""
        out = []
        for tables in self.filters:
            total = tables[0].take(windows[:, :WINDOW], axis=0)
            for k in range(1, len(tables)):
                total += tables[k].take(windows[:, k:k + WINDOW], axis=0)
            out.append(total)
        return out

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self.top(np.concatenate([a.max(axis=1) for a in self.answers(windows)], axis=1))

    def top(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.tanh(pooled) @ self.weights + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def windows_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, zeros after a text's end; the text and the length of each."""
    counts = -(-np.diff(bounds) // WINDOW)
    owner = np.repeat(np.arange(len(counts)), counts)
    start = bounds[owner] + WINDOW * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
    left = bounds[owner + 1] - start
    place = np.arange(WINDOW + REACH)
    padded = np.append(data, np.zeros(WINDOW + REACH, np.uint8))
    return padded[start[:, None] + place] * (place < left[:, None]), owner, np.minimum(left, WINDOW)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 7, steps: int = 1200,
          batch: int = 128, rate: float = 0.01) -> ByteNetwork:
    """Fit the network with Adam at a falling rate; a third of the windows are cut short, so that brief texts are learned too."""
    net, rng = ByteNetwork.fresh(languages, seed), np.random.default_rng(seed)
    parts = [*net.filters, net.weights, net.bias]
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(windows), batch)
        length = np.where(rng.random(batch) < 1 / 3, rng.integers(8, WINDOW, batch), WINDOW + REACH)
        x = windows[chosen] * (np.arange(WINDOW + REACH) < length[:, None])
        answers = net.answers(x)
        best = [a.argmax(axis=1) for a in answers]
        pooled = np.concatenate([np.take_along_axis(a, b[:, None], 1)[:, 0] for a, b in zip(answers, best)], axis=1)
        error = net.top(pooled)
        error[np.arange(batch), labels[chosen]] -= 1
        error /= batch
        hidden = np.tanh(pooled)
        back = (error @ net.weights.T) * (1 - hidden ** 2)
        slopes = []
        for i, (tables, place) in enumerate(zip(net.filters, best)):
            part = back[:, i * FILTERS:(i + 1) * FILTERS]
            slots = [(k * 256 + x[np.arange(batch)[:, None], place + k].astype(np.int64)) * FILTERS + np.arange(FILTERS)
                     for k in range(len(tables))]
            slopes.append(np.bincount(np.concatenate([s.ravel() for s in slots]), np.tile(part.ravel(), len(tables)),
                                      tables.size).reshape(tables.shape))
        for p, m, s, slope in zip(parts, means, squares, [*slopes, hidden.T @ error, error.sum(axis=0)]):
            m += 0.1 * (slope - m)
            s += 0.001 * (slope ** 2 - s)
            p -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return net


def _sampled_windows(per_text: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            windows, owner, _ = windows_of(*text_bytes(batch.column(0)))
            counts = np.bincount(owner, minlength=batch.num_rows)
            first = np.cumsum(counts) - counts
            rows = [np.unique(np.linspace(f, f + n - 1, per_text).astype(int)) for f, n in zip(first, counts) if n]
            rows = np.concatenate([*rows, np.zeros(0, int)])
            yield pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in windows[rows]], pa.binary()),
                                              batch.column(1).take(pa.array(owner[rows]))], ["window", "label"])
    return run


def fit_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
                  per_language: int = 1000, per_text: int = 4) -> ByteNetwork:
    """Train on at most ``per_language`` texts of each language, ``per_text`` evenly spaced windows of each.

    Rows without id, text or language are not learned from.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("label"))
    found = (labelled_sample(rows.select("id", "label"), rows.select("id", "text").where("text rlike '\\\\p{L}'"), per_language)
             .select("text", "label").mapInArrow(_sampled_windows(per_text), "window binary, label string").toPandas())
    found = found.sort_values(["label", "window"])
    languages = sorted(found["label"].unique())
    if not languages:
        return ByteNetwork.fresh([], 0)
    labels = np.searchsorted(languages, found["label"].to_numpy(str))
    # Each language is drawn equally often.
    rng = np.random.default_rng(11)
    even = np.concatenate([rng.choice(np.flatnonzero(labels == k), np.bincount(labels).max()) for k in range(len(languages))])
    windows = np.frombuffer(b"".join(found["window"]), np.uint8).reshape(len(found), -1)
    return train(windows[even], labels[even], languages)


def predict(texts: pa.Array, net: ByteNetwork) -> tuple[np.ndarray, np.ndarray]:
    """Language and mean probability of each text over all its windows; UNDETERMINED and 0 without a letter."""
    has_letter = np.array(pc.match_substring_regex(pc.fill_null(texts, ""), r"\p{L}").to_pylist(), bool)
    windows, owner, length = windows_of(*text_bytes(texts))
    total = np.zeros((len(texts), max(1, len(net.languages))))
    for i in range(0, len(windows) if net.languages else 0, 512):
        part = slice(i, i + 512)
        np.add.at(total, owner[part], net.probabilities(windows[part]) * length[part, None])
    share = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
    known = has_letter & (total.sum(axis=1) > 0)
    names = np.array([*net.languages, UNDETERMINED], object)[np.where(known, share.argmax(axis=1), -1)]
    return names, np.where(known, np.minimum(share.max(axis=1), 1), 0.0)


def _scored(net: ByteNetwork):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            names, scores = predict(batch.column(1), net)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, net: ByteNetwork, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Language of every text, from all its windows: ``doc_id``, ``lang_pred`` and ``score`` (mean probability).

    A text that is null or has no letter gets ``und`` and score 0, as does every text when the
    network knows no language.  One row per input row, repeated and null ids included.
    """
    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(_scored(net), "doc_id long, lang_pred string, score double"))


def keep_languages(docs: DataFrame, net: ByteNetwork, text_column: str = "text", least: float = 0.3) -> DataFrame:
    """Rows of ``docs``, all columns, whose text is in one of the network's languages with a score of ``least`` or more."""
    return keep_rows(docs, text_column, lambda texts: (lambda names, scores: (names != UNDETERMINED) & (scores >= least))(*predict(texts, net)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents; a third of them, by id hash, is held out of training and flagged ``held_out``."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(True))
    net = fit_languages(docs.where(~held_out))
    return identify_languages(docs, net).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
