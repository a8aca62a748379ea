"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction, and a vector belongs to every filter that it is close enough to.  The
directions are products: after a random rotation, one short code word for each half of the
dimensions.  So the filters of a vector are decoded from two short lists of inner products,
without a look at every direction.  Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.tables import saved, table
from revlens.llm.vectors import comparable, lengths, matrix, normalised

#: Rotations, code words per half, and the most that the cosine between a vector and its filters must reach.
ROTATIONS, WORDS, CAP = 24, 8, 0.26
#: Vectors of a filter that are compared at once.
BLOCK = 1024


def product_codes(dimensions: int, seed: int = 5) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each rotation the code words of both halves, turned back, so that vectors needn't be rotated."""
    rng = np.random.default_rng(seed)
    codes = []
    for _ in range(ROTATIONS):
        turn = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
        halves = np.array_split(turn, 2, axis=1)
        words = [rng.normal(size=(WORDS, half.shape[1])) for half in halves]
        codes.append(tuple(half @ (w / np.linalg.norm(w, axis=1, keepdims=True).clip(1e-9) / np.sqrt(2)).T for half, w in zip(halves, words)))
    return codes


def widest_cap(codes: list[tuple[np.ndarray, np.ndarray]], cosine: float, pairs: int = 2000) -> float:
    """The least cosine between a vector and its filters at which about one in 10,000 pairs at ``cosine`` shares none.

    Taken from random pairs: each shares a filter up to some cap, and 2.8 standard deviations
    below the mean of these caps hardly any pair is left out.  A filter's cosine shrinks with the
    root of the dimensions, and so does the cap.
    """
    rng = np.random.default_rng(6)
    one, other = rng.normal(size=(2, pairs, len(codes[0][0])))
    one = normalised(one)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other = cosine * one + np.sqrt(max(0.0, 1 - cosine ** 2)) * other / np.linalg.norm(other, axis=1, keepdims=True).clip(1e-9)
    shared = np.full(pairs, -1.0)
    for left, right in codes:
        a, b = ((rows @ left)[:, :, None] + (rows @ right)[:, None] for rows in (one, other))
        shared = np.maximum(shared, np.minimum(a, b).max(axis=(1, 2)))
    return min(CAP, float(shared.mean() - 2.8 * shared.std()))


def decoded(rows: np.ndarray, codes: list[tuple[np.ndarray, np.ndarray]], cap: float) -> tuple[np.ndarray, np.ndarray]:
    """All (row, filter) pairs whose cosine reaches ``cap``, by row and then filter."""
    found = []
    for number, (left, right) in enumerate(codes):
        a, b = rows @ left, rows @ right
        # Only first words that the best second word can lift to the cap are carried on.
        row, first = np.nonzero(a + b.max(axis=1, keepdims=True) >= cap)
        pick, second = np.nonzero(a[row, first][:, None] + b[row] >= cap)
        found.append((row[pick], (number * WORDS + first[pick]) * WORDS + second))
    row, filter_ = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((filter_, row))
    return row[order], filter_[order]


def _filtered(codes: dict[int, tuple[list[tuple[np.ndarray, np.ndarray]], float]]):
    """Adds each vector's filters, from the codes and the cap for its length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = whole.column(3).to_numpy()
            for length in np.unique(sizes).tolist():
                batch = whole.take(pa.array(np.flatnonzero(sizes == length)))
                row, filter_ = decoded(normalised(matrix(batch.column(2))), *codes[length])
                ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
                filters = pa.ListArray.from_arrays(pa.array(ends), pa.array(filter_.astype(np.int16)))
                yield pa.RecordBatch.from_arrays([*batch.columns, filters], ["id", "label", "vector", "length", "filters"])
    return run


def _linked(cosine: float):
    """Links within a block: for each vector the links that no earlier filter shows, and the smallest id it reaches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.zeros((3, 0), np.int64)]
            for row in range(batch.num_rows):
                filter_, across, members = batch.column(0)[row].as_py(), batch.column(1)[row].as_py(), batch.column(2)[row].values
                ids, own = members.field("id").to_numpy(), members.field("own").to_numpy()
                unit = normalised(matrix(members.field("vector")))
                links = (unit @ unit.T >= cosine) & (ids[:, None] != ids)
                if across:
                    links &= own[:, None] != own
                some = np.flatnonzero(links.any(axis=1))
                if not len(some):
                    continue
                links, ids = links[np.ix_(some, some)], ids[some]
                filters = members.field("filters").take(pa.array(some))
                flat, owner = filters.flatten().to_numpy(), np.repeat(np.arange(len(some)), filters.value_lengths().to_numpy())
                earlier = np.zeros((len(some), ROTATIONS * WORDS ** 2), np.float32)
                earlier[owner[flat < filter_], flat[flat < filter_]] = 1
                new = links & (earlier @ earlier.T == 0)
                least, before = ids, None
                while before is None or (least != before).any():
                    before, least = least, np.minimum(least, np.where(links, least, np.iinfo(np.int64).max).min(axis=1))
                out.append(np.stack([ids, new.sum(axis=1), least]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out, axis=1)], ["id", "links", "least"])
    return run


def vector_near_duplicates(vectors: DataFrame, cosine: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding",
                           label_column: str = "label") -> DataFrame:
    """Link vectors of one label and length whose cosine is at least ``cosine``.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable over links, itself included) and ``kept`` (it is
    that smallest id).  Rows without label, and vectors that are null, zero or hold null or
    non-finite components, link with nothing; a row without id is kept with a null component.
    Rows that share an id don't link with each other.

    Each pair is counted in the first filter that it shares, and a filter's vectors are compared in
    blocks of bounded size, so a large group is split over many tasks and its pairs are never rows.
    """
    rows = comparable(vectors, id_column, vector_column, F.col(label_column).alias("label")).where("label is not null")
    codes = {n: product_codes(n) for n in lengths(rows)}
    codes = {n: (code, widest_cap(code, cosine)) for n, code in codes.items()}
    schema = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in ("id", "label", "vector"))
    members = saved(rows.select("id", "label", "vector", F.size("vector").alias("length"))
                    .mapInArrow(_filtered(codes), schema + ", length int, filters array<smallint>"))
    key = ["label", "length", "filter"]
    places = members.select("label", "length", F.explode("filters").alias("filter"))
    sizes = places.groupBy(key).count().where("count > 1").select(*key, F.ceil(F.col("count") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    dealt = (members.select("label", "length", F.explode("filters").alias("filter"), "id", "vector", "filters")
             .join(sizes, key).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    blocks = (dealt.groupBy(*key, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
              .agg(F.collect_list(F.struct("id", "own", "vector", "filters")).alias("members")))
    found = saved(blocks.select(F.col("filter").cast("int"), (F.col("i") != F.col("j")).alias("across"), "members")
                  .mapInArrow(_linked(cosine), "id long, links long, least long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("id", "least").distinct()).toDF("id", "component")
    return (vectors.select(F.col(id_column).cast("long").alias("id")).join(links, "id", "left").join(parts, "id", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"), F.col("component").isNull().alias("kept")))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, at a cosine of 0.93 within a label."""
    return vector_near_duplicates(table(spark, folder, "embeddings"))
