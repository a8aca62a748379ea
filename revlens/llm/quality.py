"""Document quality by a generalised additive model with pairwise interactions.

Each feature, and each of a few chosen pairs of features, owns a lookup table over its bins.  The
tables are learned by cyclic boosting: in turn, every table is raised a little by a shallow tree
fitted to what the others leave unexplained.  A text's score is a sum of looked-up values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.sampling import fold, labelled_sample
from revlens.llm.tables import table
from revlens.llm.words import keep_rows, shingle_hashes, slices, text_bytes, word_hashes

BINS = 32
THRESHOLD = 0.3
FEATURES = ("bytes", "upper", "digits", "stops", "marks", "other_marks", "spaces", "lines", "word_length", "echoed_words",
            "distinct_words", "distinct_runs", "most_common_byte")

_byte = np.arange(256)
_upper, _lower = (_byte >= 0x41) & (_byte <= 0x5A), (_byte >= 0x61) & (_byte <= 0x7A)
_digit, _space = (_byte >= 0x30) & (_byte <= 0x39), np.isin(_byte, [0x20, 0x09, 0x0D])
_stop = np.isin(_byte, [ord(c) for c in ".,;:'\"-?()"])
_mark = (_byte > 0x20) & (_byte < 0x7F) & ~(_upper | _lower | _digit | _stop)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each whole text; a null text counts as empty."""
    data, bounds = text_bytes(texts)
    size = np.maximum(np.diff(bounds), 1)
    words, first = word_hashes(data, bounds)
    runs, run_first = shingle_hashes(words, first, 3)
    same = np.append(words[1:] == words[:-1], False)
    out = np.zeros((len(texts), len(FEATURES)))
    for i, (a, b, v, w, r, s) in enumerate(zip(bounds[:-1], bounds[1:], first[:-1], first[1:], run_first[:-1], run_first[1:])):
        if a == b:
            continue
        counts = np.bincount(data[a:b], minlength=256)
        n = max(w - v, 1)
        marks = counts[_mark]
        letters = counts[~_space]
        out[i] = (np.log1p(b - a), counts[_upper].sum() / max(1, counts[_upper | _lower].sum()), counts[_digit].sum(), counts[_stop].sum(),
                  marks.sum(), marks.sum() - marks.max(), counts[_space].sum(), counts[0x0A], (b - a) / n, same[v:w - 1].sum() / n if w > v else 0,
                  len(np.unique(words[v:w])) / n, len(np.unique(runs[r:s])) / max(s - r, 1), letters.max())
    for name in ("digits", "stops", "marks", "other_marks", "spaces", "lines", "most_common_byte"):
        out[:, FEATURES.index(name)] /= size
    return out


@dataclass
class AdditiveModel:
    """Bin edges of each feature, a table for each single feature and one for each chosen pair."""

    base: float
    edges: list[np.ndarray]
    single: np.ndarray
    pairs: list[tuple[int, int]]
    double: np.ndarray

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, f, "right") for e, f in zip(self.edges, features.T)], axis=1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = self.base + self.single[np.arange(len(self.edges)), bins].sum(axis=1)
        for table_, (i, j) in zip(self.double, self.pairs):
            total += table_[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-total))


def _cut(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins."""
    left, w_left = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    gain = left ** 2 / (w_left + 1) + (slope.sum() - left) ** 2 / (weight.sum() - w_left + 1)
    place = int(gain.argmax())
    return float(gain[place] - slope.sum() ** 2 / (weight.sum() + 1)), place + 1


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values of a shallow tree over one feature's bins."""
    if depth == 0 or len(slope) < 2 or (cut := _cut(slope, weight))[0] <= 1e-9:
        return np.full(len(slope), slope.sum() / (weight.sum() + 1))
    return np.concatenate([_tree(slope[part], weight[part], depth - 1) for part in (slice(None, cut[1]), slice(cut[1], None))])


def _tree2(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts one feature of a pair, then the other on each side."""
    best, values = -1.0, np.zeros_like(slope)
    for turned in (False, True):
        s, w = (np.cumsum(np.cumsum(x.T if turned else x, axis=0), axis=1) for x in (slope, weight))
        # All first cuts (rows) and second cuts (columns) at once, on the side before the first cut and after it.
        sides = [(s[:-1], w[:-1]), (s[-1] - s[:-1], w[-1] - w[:-1])]
        gains = [x[:, :-1] ** 2 / (v[:, :-1] + 1) + (x[:, -1:] - x[:, :-1]) ** 2 / (v[:, -1:] - v[:, :-1] + 1) for x, v in sides]
        total = gains[0].max(axis=1) + gains[1].max(axis=1)
        first = int(total.argmax())
        if total[first] > best:
            best, tree = float(total[first]), np.zeros_like(slope)
            for rows, gain, (x, v) in zip((slice(None, first + 1), slice(first + 1, None)), gains, sides):
                cut = int(gain[first].argmax())
                low, load = x[first, cut], v[first, cut]
                tree[rows, :cut + 1] = low / (load + 1)
                tree[rows, cut + 1:] = (x[first, -1] - low) / (v[first, -1] - load + 1)
            values = tree.T if turned else tree
    return best, values


def fit_additive(features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.2, pairs: int = 6) -> AdditiveModel:
    """Learn single tables first, then tables of the ``pairs`` whose interaction explains most of the rest."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    edges = [np.unique(np.quantile(f, np.linspace(0, 1, BINS + 1)[1:-1])) if len(labels) else np.zeros(0) for f in features.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, np.zeros((len(edges), BINS)), [], np.zeros((0, BINS, BINS)))
    if labels.min(initial=1) == labels.max(initial=0) or not len(labels):
        return model
    bins = model.bins(features)
    total = np.full(len(labels), model.base)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        odds = 1 / (1 + np.exp(-total))
        return labels - odds, odds * (1 - odds)

    for _ in range(rounds):
        for i in range(len(edges)):
            slope, weight = (np.bincount(bins[:, i], r, BINS) for r in residual())
            step = rate * _tree(slope, weight)
            model.single[i] += step
            total += step[bins[:, i]]
    cells = {p: bins[:, p[0]] * BINS + bins[:, p[1]] for p in combinations(range(len(edges)), 2)}
    sums = lambda cell: (np.bincount(cell, r, BINS * BINS).reshape(BINS, BINS) for r in residual())
    model.pairs = sorted(cells, key=lambda p: -_tree2(*sums(cells[p]))[0])[:pairs]
    model.double = np.zeros((len(model.pairs), BINS, BINS))
    for _ in range(rounds // 3):
        for table_, pair in zip(model.double, model.pairs):
            step = rate * _tree2(*sums(cells[pair]))[1]
            table_ += step
            total += step.reshape(-1)[cells[pair]]
    return model


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 0):
        values = text_features(batch.column(0))
        yield pa.RecordBatch.from_arrays([batch.column(1), *(pa.array(v) for v in values.T)], ["label", *FEATURES])


def fit_quality(labels: DataFrame, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", per_class: int = 10_000) -> AdditiveModel:
    """Learn from at most ``per_class`` texts of each label, 0 and 1, weighted back to their shares in ``labels``.

    Rows without id or label, or with another label, are not learned from.  With one label or
    none every text gets the same score.
    """
    rows = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1)")
    found = (labelled_sample(rows, docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), per_class)
             .select("text", "label").mapInArrow(_featured, "label int, " + ", ".join(f"{f} double" for f in FEATURES)).toPandas())
    found = found.sort_values(list(found.columns), ignore_index=True)
    model = fit_additive(found[list(FEATURES)].to_numpy(float), found["label"].to_numpy(float))
    counts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    drawn = found["label"].value_counts()
    if len(drawn) == 2:
        model.base += float(np.log(counts[1] / counts[0]) - np.log(drawn[1] / drawn[0]))
    return model


def _scored(model: AdditiveModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            scores = model.scores(text_features(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])
    return run


def score_quality(docs: DataFrame, model: AdditiveModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Quality of every whole text: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from THRESHOLD on).

    Null and empty texts are scored as texts without words.  One row per input row, repeated and
    null ids included.
    """
    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(_scored(model), "doc_id long, score double, predicted int"))


def keep_quality(docs: DataFrame, model: AdditiveModel, text_column: str = "text") -> DataFrame:
    """Rows of ``docs``, all columns, whose text scores THRESHOLD or more."""
    return keep_rows(docs, text_column, lambda texts: model.scores(text_features(texts)) >= THRESHOLD)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents; a fifth of them, by id hash, is held out of training and flagged ``held_out``."""
    docs, held_out = table(spark, folder, "documents"), F.coalesce(fold("doc_id", 5) == 0, F.lit(True))
    model = fit_quality(table(spark, folder, "labels").where(~held_out), docs)
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
