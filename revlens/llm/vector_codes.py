"""Compression of vectors into short codes, with codebooks learned by bounded nearest-entry search.

A vector is cut into parts, and each part is replaced by the number of the nearest entry in its
codebook.  Between rounds, every part keeps its closest entries with a lower bound on the distance
to each and one bound for all others.  Entries move little, so after a round the bounds settle most
parts; only entries whose bound doesn't rule them out are compared, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.tables import BROADCAST_IDS, saved, table
from revlens.llm.vectors import lengths, matrix

#: Parts of a vector, and whole numbers to a unit; components have to stay below LIMIT, so that errors fit 64 bits.
PARTS, SCALE, LIMIT = 4, 1024, 2.0 ** 14
#: Closest entries that a part keeps at first, and at least.
CLOSEST, LEAST = 32, 2
#: Lower bounds are kept in single precision, lowered by this share to stay below the distance.
SAFE = 1 - 2.0 ** -20


@dataclass(frozen=True)
class Book:
    """Entries of each part's codebook, how far each moved in the last round, and the length of the lists to read and to write."""

    entries: list[np.ndarray]
    moved: list[np.ndarray] | None
    closest: int
    kept: int

    def digest(self) -> str:
        return hashlib.sha256(",".join(str(x) for part in self.entries for x in part.reshape(-1).tolist()).encode()).hexdigest()


def _state(closest: int) -> np.dtype:
    """What is kept of a part between rounds."""
    return np.dtype([("code", "u1"), ("near", "u1", (closest,)), ("bounds", "f4", (closest,)), ("outer", "f4")])


def _error(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points - entries) ** 2).sum(axis=1)


def _least(row: np.ndarray, entry: np.ndarray, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's entry of the least error, and that error; of equal ones the first entry."""
    order = np.lexsort((entry, error, row))
    first = order[np.append(True, np.diff(row[order]) > 0)] if len(order) else order
    return entry[first], error[first]


def search_all(points: np.ndarray, entries: np.ndarray, closest: int) -> tuple[np.ndarray, np.ndarray]:
    """New states and exact errors of parts, from a look at every entry."""
    p, e = points.astype(float), entries.astype(float)
    sizes = (p * p).sum(axis=1)[:, None] + (e * e).sum(axis=1)
    about = sizes - 2 * (p @ e.T)
    # Rounding may blur distances by this much, so all entries that close to the least are compared in whole numbers.
    blur = sizes.max(axis=1, keepdims=True) * 2.0 ** -44
    row, entry = np.nonzero(about <= about.min(axis=1, keepdims=True) + 2 * blur)
    code, error = _least(row, entry, _error(points[row], entries[entry]))
    state = np.zeros(len(points), _state(closest))
    state["code"], state["bounds"], state["outer"] = code, np.inf, np.inf
    order = np.argsort(about, axis=1)[:, :closest + 1]
    bounds = np.sqrt(np.maximum(np.take_along_axis(about, order, axis=1) - blur, 0)) * SAFE
    listed = min(closest, len(entries))
    state["near"][:, :listed], state["bounds"][:, :listed] = order[:, :listed], bounds[:, :listed]
    if len(entries) > closest:
        state["outer"] = bounds[:, closest]
    return state, error


def search_bounded(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, state: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """New states, exact errors, and how many listed entries each part had to compare (one more than listed: all entries)."""
    near, code = state["near"], state["code"].astype(np.int64)
    bounds = (state["bounds"] - moved[near]) * SAFE
    outer = (state["outer"] - moved.max()) * SAFE
    own = _error(points, entries[code])
    row, place = np.nonzero(bounds <= np.sqrt(own)[:, None])
    error = _error(points[row], entries[near[row, place]])
    bounds[row, place] = np.sqrt(error) * SAFE
    depth = np.bincount(row, minlength=len(points))
    code, error = _least(np.concatenate([np.arange(len(points)), row]), np.concatenate([code, near[row, place]]), np.concatenate([own, error]))
    order = np.argsort(bounds, axis=1, kind="stable")
    near, bounds = np.take_along_axis(near, order, axis=1), np.take_along_axis(bounds, order, axis=1)
    fresh = np.zeros(len(points), _state(kept))
    listed = min(kept, near.shape[1])
    fresh["bounds"] = np.inf
    fresh["code"], fresh["near"][:, :listed], fresh["bounds"][:, :listed] = code, near[:, :listed], bounds[:, :listed]
    fresh["outer"] = np.minimum(outer, bounds[:, listed]) if near.shape[1] > listed else outer
    unsure = np.flatnonzero(outer <= np.sqrt(error))
    if len(unsure):
        fresh[unsure], error[unsure] = search_all(points[unsure], entries, kept)
        depth[unsure] = state["near"].shape[1] + 1
    return fresh, error, depth


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Rows whose vectors have one length, few enough to compare with all entries at once."""
    for batch in batches:
        sizes = np.diff(batch.column(2).offsets.to_numpy())
        for length in np.unique(sizes).tolist():
            same = batch.take(pa.array(np.flatnonzero(sizes == length)))
            step = max(1, 2 ** 22 // max(length, 1024))
            yield from ((length, same.slice(at, step)) for at in range(0, same.num_rows, step))


def _parts(vectors: pa.Array, length: int) -> list[np.ndarray]:
    whole = np.floor(matrix(vectors) * SCALE).astype(np.int64) if length else np.zeros((len(vectors), 0), np.int64)
    return np.array_split(whole, PARTS, axis=1)


def _assigned(books: dict[int, Book]):
    """Finds each part's nearest entry; the new states take the place of the old."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, batch in _slices(batches):
            book, n = books[length], batch.num_rows
            before = None if book.moved is None else np.frombuffer(b"".join(batch.column(3).to_pylist()), _state(book.closest)).reshape(n, PARTS)
            states, errors, depths = np.zeros((n, PARTS), _state(book.kept)), np.zeros(n, np.int64), np.zeros(n, np.int64)
            for part, points in enumerate(_parts(batch.column(2), length)):
                if before is None:
                    states[:, part], error = search_all(points, book.entries[part], book.kept)
                else:
                    states[:, part], error, depth = search_bounded(points, book.entries[part], book.moved[part], before[:, part], book.kept)
                    depths = np.maximum(depths, depth)
                errors += error
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([row.tobytes() for row in states], pa.binary()), pa.array(errors), pa.array(depths)],
                                             ["id", "label", "vector", "state", "error", "depth"])
    return run


def _summed(books: dict[int, Book]):
    """Of all rows of a task: the sum and number of the parts of each entry, and how often each depth was needed (as part -1)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for length, batch in _slices(batches):
            book = books[length]
            states = np.frombuffer(b"".join(batch.column(3).to_pylist()), _state(book.kept)).reshape(batch.num_rows, PARTS)
            for part, points in enumerate(_parts(batch.column(2), length)):
                total = sums.setdefault((length, part), np.zeros((len(book.entries[part]), points.shape[1] + 1), np.int64))
                np.add.at(total, states["code"][:, part], np.column_stack([points, np.ones(len(points), np.int64)]))
            np.add.at(sums.setdefault((length, -1), np.zeros((258, 1), np.int64)), batch.column(4).to_numpy(), 1)
        for (length, part), total in sums.items():
            entry, place = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(entry), length)), pa.array(np.full(len(entry), part)), pa.array(entry), pa.array(place),
                                              pa.array(total[entry, place])], ["length", "part", "entry", "place", "total"])
    return run


def _moved(book: Book, totals: dict[int, np.ndarray]) -> Book:
    """The codebook after each used entry went to the mean of its parts, and lists as long as all but a few parts needed."""
    entries, moved = [], []
    for part, old in enumerate(book.entries):
        count = totals[part][:, -1:]
        new = np.where(count > 0, totals[part][:, :-1] // np.maximum(count, 1), old)
        entries.append(new)
        moved.append(np.sqrt(_error(new, old)) / SAFE)
    depths = totals[-1][:, 0].cumsum()
    needed = int(np.searchsorted(depths, 0.98 * depths[-1]))
    kept = min(2 * book.kept, 128) if needed > book.closest else max(LEAST, needed + 1)
    return Book(entries, moved, book.kept, kept if book.moved else book.kept)


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                     entries: int = 256, rounds: int = 4) -> DataFrame:
    """Codes of all vectors and what they lose.

    Components are rounded down to multiples of 1/1024.  The codebook of each of the four parts
    starts as that part of the vectors with the ``entries`` (256 at most) smallest ids; in each
    round every part goes to its nearest entry, of equally near ones the first, and every used
    entry to the mean of its parts, rounded down.

    Returns ``vec_id``, ``code`` (two hexadecimal digits a part), ``error`` (squared distances over
    all parts, in 1/1024), ``label_error`` (errors summed over the rows of a label; null is a label)
    and ``codebooks_sha256`` (of the entries' numbers, comma-joined).

    Left out are vectors that are null or hold null or non-finite components; so are those with
    components of 16,384 and more.  Vectors of each length have codebooks of their own.  A row without id
    gets a code but starts no entry; repeated rows count each.  Other columns are not read, and an
    empty table gives an empty result.
    """
    single = vectors.schema[vector_column].dataType.simpleString() == "array<float>"
    vector = F.col(vector_column) if single else F.col(vector_column).cast("array<double>")
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), vector.alias("vector"))
            .where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LIMIT))))
    books = {}
    for length in lengths(rows):
        first = rows.where((F.size("vector") == length) & F.col("id").isNotNull()).orderBy("id", "vector").limit(entries).collect()
        first = first or rows.where(F.size("vector") == length).orderBy("vector").limit(1).collect()
        start = np.floor(np.array([r["vector"] for r in first], float).reshape(len(first), length) * SCALE).astype(np.int64)
        books[length] = Book(np.array_split(start, PARTS, axis=1), None, CLOSEST, CLOSEST)

    types = [f"{name} {rows.schema[name].dataType.simpleString()}" for name in ("id", "label", "vector")]
    schema = ", ".join([*types, "state binary", "error long", "depth long"])
    current, before = rows.withColumn("state", F.lit(None).cast("binary")), None
    for turn in range(rounds + 1):
        current = current.select("id", "label", "vector", "state").mapInArrow(_assigned(dict(books)), schema)
        if turn == rounds:
            break
        # Kept in the executors: what is lost with one is computed again from the table, without a shuffle.
        current = current.persist(StorageLevel.MEMORY_AND_DISK)
        sums = (current.select("id", "label", "vector", "state", "depth").mapInArrow(_summed(dict(books)), "length long, part long, entry long, place long, total long")
                .groupBy("length", "part", "entry", "place").agg(F.sum("total")).collect())
        if before:
            before.unpersist()
        before = current
        totals = {length: {part: np.zeros((len(e), e.shape[1] + 1), np.int64) for part, e in enumerate(book.entries)} | {-1: np.zeros((258, 1), np.int64)}
                  for length, book in books.items()}
        for length, part, entry, place, total in sums:
            totals[length][part][entry, place] = total
        books = {length: _moved(book, totals[length]) for length, book in books.items()}

    width = {length: _state(book.kept).itemsize for length, book in books.items()}
    size = F.size("vector")
    by_length = lambda values: F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), size) if values else F.lit(None)
    code = F.lower(F.concat(*[F.hex(F.substring("state", F.lit(part) * by_length(width) + 1, F.lit(1))) for part in range(PARTS)]))
    digest = by_length({length: book.digest() for length, book in books.items()})
    coded = saved(current.select("id", "label", code.alias("code"), "error", digest.cast("string").alias("digest")))
    if before:
        before.unpersist()
    labels = saved(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    few = labels.count() <= BROADCAST_IDS
    return (coded.join(F.broadcast(labels) if few else labels, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.col("digest").alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, from codebooks of 256 entries after four rounds."""
    return compress_vectors(table(spark, folder, "embeddings"))
