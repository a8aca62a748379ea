"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order of its nearest pivots.  Vectors are dealt to segments of
bounded size; within a segment each pivot has an inverted file of the vectors that rank it, with
the rank.  A query walks the files of its own pivots, adds up the footrule distance between its
order and every vector's, and compares the closest share of the segment exactly.

Blocks of queries travel to the segments and are searched as they arrive: a segment is indexed
once, and neither side is ever held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.tables import saved, table
from revlens.llm.vectors import comparable, lengths, matrix, normalised

#: Pivots, how many of them an order lists, and the share and least number of a segment's vectors that are compared exactly.
PIVOTS, LISTED, SHARE, LEAST = 256, 64, 0.3, 1024
SEGMENT, QUERY_BLOCK = 8192, 1024


def pivot_orders(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each row, nearest first."""
    return np.argsort(-(rows @ pivots.T), axis=1, kind="stable")[:, :LISTED]


def inverted_files(orders: np.ndarray, pivots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pivot the rows that list it and the ranks they give it."""
    flat, ranks = orders.ravel(), np.tile(np.arange(orders.shape[1]), len(orders))
    by_pivot = np.argsort(flat, kind="stable")
    bounds = np.searchsorted(flat[by_pivot], np.arange(pivots + 1))
    return [(by_pivot[a:b] // orders.shape[1], ranks[by_pivot[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])]


def footrule(order: np.ndarray, files: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """Footrule distance of one order to those of ``size`` rows; a pivot that is not listed ranks last.

    Up to a constant: rows start at the distance of lists without a common pivot, and each common
    pivot takes off what it saves.
    """
    last = len(order)
    total = np.zeros(size, np.int64)
    for rank, pivot in enumerate(order):
        rows, ranks = files[pivot]
        total[rows] += 2 * (np.maximum(ranks, rank) - last)
    return total


def _searched(pivots: np.ndarray, k: int, share: float):
    """Searches each segment for the blocks of queries that follow it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed = None
        for batch in batches:
            for segment, is_query, members in zip(*(batch.column(c).to_pylist() for c in ("segment", "is_query")), batch.column("members")):
                if is_query and segment != indexed:
                    continue  # No vector fell into this segment.
                block, vectors = members.values.field("id").to_numpy(), normalised(matrix(members.values.field("vector")))
                orders = pivot_orders(vectors, pivots)
                if not is_query:
                    indexed, ids, rows, files = segment, block, vectors, inverted_files(orders, len(pivots))
                    compared = min(len(ids), max(k + 1, LEAST, int(np.ceil(share * len(ids))))) - 1
                    continue
                out = []
                for query, vector, order in zip(block, vectors, orders):
                    distance = footrule(order, files, len(ids))
                    near = np.flatnonzero((distance <= np.partition(distance, compared)[compared]) & (ids != query))
                    scores = (rows[near] * vector).sum(axis=1)
                    best = np.lexsort((ids[near], -scores))[:k]
                    out.append((np.full(len(best), query), ids[near][best], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding", share: float = SHARE) -> DataFrame:
    """The ``k`` nearest vectors by cosine of every row that ``queries`` selects: ``query_id``, ``rank``, ``vec_id``, ``score``.

    All rows but the query's own whose vectors have its length are candidates; with fewer than ``k`` of them, all are returned.
    Ties go to the smaller id.  Rows whose id is null, or whose vector is null, zero or holds a null
    or non-finite component, take no part.  Rows that share
    an id are one candidate with the best of their scores.  Pivots are the vectors whose ids hash
    lowest, at most PIVOTS; every vector is indexed.
    """
    rows = comparable(vectors.withColumn("is_query_", queries), id_column, vector_column, F.col("is_query_"))
    parts = [_neighbours_of_one_length(rows.where(F.size("vector") == n), k, share) for n in lengths(rows) or [0]]
    return reduce(DataFrame.union, parts)


def _neighbours_of_one_length(rows: DataFrame, k: int, share: float) -> DataFrame:
    pivots = normalised(np.array([r["vector"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()] or [[1.0]]))
    segments = max(1, -(-rows.count() // SEGMENT))
    members = F.collect_list(F.struct("id", "vector")).alias("members")
    deal = lambda n, *seed: F.pmod(F.xxhash64("id", *seed), F.lit(n))
    indexed = rows.groupBy(deal(segments).alias("segment")).agg(members).select("segment", F.lit(False).alias("is_query"), "members")
    asked = rows.where("is_query_")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    # Every block of queries visits every segment and comes after its vectors.
    visits = F.explode(F.sequence(*(F.lit(n).cast("long") for n in (0, segments - 1)))).alias("segment")
    asked = asked.groupBy(deal(blocks, F.lit(1)).alias("block")).agg(members).select(visits, F.lit(True).alias("is_query"), "members")
    dealt = indexed.unionByName(asked).repartitionById(segments, F.col("segment").cast("int")).sortWithinPartitions("segment", "is_query")
    found = saved(dealt.mapInArrow(_searched(pivots, k, share), "query_id long, vec_id long, score double"))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
