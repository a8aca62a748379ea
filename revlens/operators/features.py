"""Text features: n-gram terms, a TF-IDF vocabulary and sublinear TF-IDF weights.

Texts are tokenised a bounded number of characters at a time.  A vocabulary is aggregated from
counts that are already summed over such a part, and vectors are made straight from the texts, so
the many terms of large inputs are neither stored nor shuffled.  Where rows need their terms, these
stay together in one array column.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.text import _fold

TERM_COUNTS = T.ArrayType(T.StructType([T.StructField("term", T.StringType()), T.StructField("tf", T.LongType())]))
TERM_WEIGHTS = T.ArrayType(T.StructType([T.StructField("term", T.StringType()), T.StructField("weight", T.DoubleType())]))

# Runs of two or more word characters (Unicode letters, numbers and underscore).
_TOKEN = re.compile(r"\w\w+")


#: Characters of text that are tokenised at a time, so that long texts don't need more memory.
CHARACTERS = 1 << 20


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """A batch of texts cut after every CHARACTERS bytes; a text is never cut."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(ends // CHARACTERS)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(texts)]):
        yield texts.slice(start, end - start)


@dataclass(frozen=True)
class _Counts:
    """Terms of some texts: each entry has its text's place, its term's place in ``names`` and its count."""

    names: pa.Array
    owner: np.ndarray
    term: np.ndarray
    tf: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Counts":
        tokens = [_TOKEN.findall(_fold(text)) if text else [] for text in texts.to_pylist()]
        owner = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
        coded = pa.array(list(chain.from_iterable(tokens)), pa.string()).dictionary_encode()
        words, word, size = coded.dictionary, coded.indices.to_numpy().astype(np.int64), max(len(coded.dictionary), 1)
        first = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, pair = np.unique(word[first] * size + word[first + 1], return_inverse=True)
        names = pa.concat_arrays([words, pc.binary_join_element_wise(words.take(pa.array(pairs // size)), words.take(pa.array(pairs % size)), " ")])
        entries, tf = np.unique(np.concatenate([owner, owner[first]]) * max(len(names), 1) + np.concatenate([word, size + pair]), return_counts=True)
        return cls(names, entries // max(len(names), 1), entries % max(len(names), 1), tf.astype(np.int64))


def _in_parts(texts: pa.Array, made: Callable[[pa.Array], pa.Array]) -> pa.Array:
    return pa.concat_arrays([made(part) for part in _parts(texts)])


@F.arrow_udf(TERM_COUNTS)
def term_counts(texts: pa.Array) -> pa.Array:
    """Per text: every unigram and adjacent-token bigram of the folded text with its count.

    Folding (lower case, NFKD, combining marks dropped), tokenising and
    counting happen in one pass over each text, so terms leave the Python
    worker already counted per text and need no shuffle to be counted.
    """
    def counted(part: pa.Array) -> pa.Array:
        counts = _Counts.of(part)
        terms = pa.StructArray.from_arrays([counts.names.take(pa.array(counts.term)), pa.array(counts.tf)], ["term", "tf"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(counts.owner, np.arange(len(part) + 1)), pa.int32()), terms)
    return _in_parts(texts, counted)


def exploded_terms(df: DataFrame, terms: str | Column, *keep: str) -> DataFrame:
    """One row per term of a ``terms`` column, beside the columns to keep."""
    return df.select(*keep, F.explode(terms).alias("_t")).select(*keep, F.col("_t.term").alias("term"), F.col("_t.tf").alias("tf"))


def ngram_counts(df: DataFrame, id_col: str, text_col: str, carry: list[str] | tuple = ()) -> DataFrame:
    """One row per (id, term) with ``tf``, the term's occurrences in that text.

    ``carry`` columns (functions of the id, such as its split) ride along.
    Ids must be unique in ``df``.
    """
    return exploded_terms(df, term_counts(F.col(text_col)), id_col, *carry)


def term_statistics(df: DataFrame, text_col: str) -> DataFrame:
    """Per term of the texts: how many hold it (``df``) and how often they do in all (``total_count``)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(_parts(batch.column(0)) for batch in batches):
            counts = _Counts.of(part)
            texts = np.bincount(counts.term, minlength=len(counts.names))
            total = np.bincount(counts.term, counts.tf, len(counts.names)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([counts.names, pa.array(texts, pa.int64()), pa.array(total)], ["term", "df", "total_count"])
    parts = df.select(text_col).mapInArrow(counted, "term string, df long, total_count long")
    return parts.groupBy("term").agg(F.sum("df").alias("df"), F.sum("total_count").alias("total_count"))


def fit_vocabulary(train_counts: DataFrame, n_docs: int | DataFrame, id_col: str, min_df: int = 2,
                   max_features: int = 50000) -> DataFrame:
    """The vocabulary of exploded term counts; see ``vocabulary_of``."""
    stats = train_counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total_count"))
    return vocabulary_of(stats, n_docs, min_df, max_features)


def vocabulary_of(stats: DataFrame, n_docs: int | DataFrame, min_df: int = 2, max_features: int = 50000) -> DataFrame:
    """Terms with ``df >= min_df`` ranked by total count, then term; top ``max_features``.

    ``idf = ln((1 + n) / (1 + df)) + 1`` and ``term_index`` is the position in
    code-point order of the kept terms.  The top-k plans as a distributed
    take-ordered; the index window sees only the kept terms.
    """
    kept = (stats.filter(F.col("df") >= min_df)
            .orderBy(F.desc("total_count"), F.asc("term")).limit(max_features))
    if isinstance(n_docs, DataFrame):
        n_docs = int(n_docs.first()["n"])
    n = F.lit(n_docs)
    idf = F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + 1.0
    w = Window.orderBy("term")
    return kept.select("term", (F.row_number().over(w) - 1).cast("int").alias("term_index"),
                       F.col("df").cast("bigint").alias("df"), F.col("total_count").cast("bigint").alias("total_count"),
                       idf.alias("idf"))


@dataclass(frozen=True)
class Weights:
    """Computes sublinear, L2-normalised weights ``(1 + ln tf) * idf`` over a vocabulary's terms."""

    terms: pa.Array
    idf: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "Weights":
        """Takes the vocabulary to the driver and so to each task; it holds at most ``max_features`` terms."""
        rows = vocabulary.select("term", "idf").orderBy("term_index").collect()
        return cls(pa.array([r["term"] for r in rows], pa.string()), np.array([r["idf"] for r in rows], float))

    def _places(self, terms: pa.Array) -> np.ndarray:
        return pc.fill_null(pc.index_in(terms, self.terms), -1).to_numpy(zero_copy_only=False).astype(np.int64)

    def _weighed(self, rows: int, owner: np.ndarray, place: np.ndarray, tf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each row's known terms end, their places in the vocabulary (ascending in a row) and their weights."""
        known = np.flatnonzero(place >= 0)
        known = known[np.lexsort((place[known], owner[known]))]
        owner, place = owner[known], place[known]
        raw = (1 + np.log(tf[known].astype(float))) * self.idf[place]
        norms = np.sqrt(np.bincount(owner, raw * raw, rows))
        return np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32), place.astype(np.int32), raw / norms[owner]

    def _weighed_lists(self, counted: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat = counted.flatten()
        owner = np.repeat(np.arange(len(counted)), pc.fill_null(counted.value_lengths(), 0).to_numpy(zero_copy_only=False))
        return self._weighed(len(counted), owner, self._places(flat.field(0)), flat.field(1).to_numpy(zero_copy_only=False))

    def _sparse(self, ends: np.ndarray, places: np.ndarray, weights: np.ndarray) -> pa.Array:
        lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v)) for v in (places, weights)]
        sparse = np.zeros(len(ends) - 1, np.int8)
        return pa.StructArray.from_arrays([pa.array(sparse), pa.array(sparse + np.int32(max(len(self.terms), 1)), pa.int32()), *lists],
                                          ["type", "size", "indices", "values"])

    def vectors(self, terms: Column) -> Column:
        """A sparse vector for each row of a ``terms`` column; a row without known terms is a zero vector."""
        @F.arrow_udf(VectorUDT())
        def built(counted: pa.Array) -> pa.Array:
            return self._sparse(*self._weighed_lists(counted))
        return built(terms)

    def text_vectors(self, texts: Column) -> Column:
        """The same vectors made from the texts themselves."""
        def of_part(part: pa.Array) -> pa.Array:
            counts = _Counts.of(part)
            return self._sparse(*self._weighed(len(part), counts.owner, self._places(counts.names)[counts.term], counts.tf))

        @F.arrow_udf(VectorUDT())
        def built(values: pa.Array) -> pa.Array:
            return _in_parts(values, of_part)
        return built(texts)

    def new_words(self, terms: Column) -> Column:
        """Whether a row has a single word that the vocabulary lacks."""
        @F.arrow_udf(T.BooleanType())
        def found(counted: pa.Array) -> pa.Array:
            term = counted.flatten().field(0)
            new = pc.and_(pc.invert(pc.is_in(term, self.terms)), pc.invert(pc.match_substring(term, " "))).to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(counted)), pc.fill_null(counted.value_lengths(), 0).to_numpy(zero_copy_only=False))
            return pa.array(np.bincount(owner[new.astype(bool)], minlength=len(counted)) > 0)
        return found(terms)

    def weighted(self, terms: Column) -> Column:
        """Known terms of each row with their weights."""
        @F.arrow_udf(TERM_WEIGHTS)
        def built(counted: pa.Array) -> pa.Array:
            ends, places, weights = self._weighed_lists(counted)
            return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([self.terms.take(pa.array(places)), pa.array(weights)], ["term", "weight"]))
        return built(terms)


def tfidf_weights(df: DataFrame, vocabulary: DataFrame, id_col: str, terms: str = "terms") -> DataFrame:
    """One row per (id, term) with the weight of each vocabulary term that a row's ``terms`` hold."""
    weighted = df.select(id_col, F.explode(Weights.of(vocabulary).weighted(F.col(terms))).alias("_t"))
    return weighted.select(id_col, F.col("_t.term").alias("term"), F.col("_t.weight").alias("weight"))


def class_weights(df: DataFrame, label: str, classes: int | None = None) -> DataFrame:
    """Balanced weights ``n / (classes * rows of the label)`` for each label present."""
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    k = F.lit(classes) if classes else F.count(F.lit(1)).over(Window.partitionBy())
    n = F.sum("rows").over(Window.partitionBy())
    return counts.select(F.col("label").cast("int").alias("label"), "rows",
                         (n.cast("double") / (k * F.col("rows"))).alias("weight"))


def complaint_terms(low_reviews: DataFrame, min_reviews: int = 3) -> DataFrame:
    """Terms that a product's low-rated reviews hold more often than low-rated reviews in general.

    ``low_reviews`` has ``parent_asin`` and ``review_text``.  A term counts once a review.  Shares
    are compared by cross-multiplied whole numbers, so equal ones never pass for larger ones.
    """
    terms = low_reviews.select("parent_asin", F.explode(term_counts(F.col("review_text"))).alias("_t"))
    by_product = terms.groupBy("parent_asin", F.col("_t.term").alias("term")).agg(F.count(F.lit(1)).alias("term_reviews"))
    everywhere = by_product.groupBy("term").agg(F.sum("term_reviews").alias("all_term_reviews"))
    sizes = low_reviews.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("product_low_reviews"))
    wide = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    own, general = wide("term_reviews", "all_low_reviews"), wide("all_term_reviews", "product_low_reviews")
    return (by_product.filter(F.col("term_reviews") >= min_reviews).join(everywhere, "term").join(sizes, "parent_asin")
            .withColumn("all_low_reviews", F.lit(low_reviews.count()).cast("bigint")).filter(own > general)
            .select("parent_asin", "term", "term_reviews", "product_low_reviews", "all_term_reviews", "all_low_reviews",
                    (own.cast("double") / general.cast("double")).alias("lift")))
