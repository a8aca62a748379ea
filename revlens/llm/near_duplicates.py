"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

A document is the set of its word shingles.  Its sketch is filled in rounds: each round throws
every shingle into a random bin and a bin keeps the smallest hash of the first round that reaches
it; after as many rounds as there are bins, each further round fills one bin with certainty.  So
every coordinate holds a value, even for a single shingle, and the share of equal coordinates of
two sketches concentrates around their Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.tables import only_ids, saved, table
from revlens.llm.words import mixed, shingle_hashes, slices, text_bytes, word_hashes

#: Coordinates of a sketch, the bands made of them, and how many a band joins: 40 bands of 6 miss a
#: pair at similarity 0.8 with a probability of 5 in a million.
BINS, BANDS, BAND = 480, 40, 6
#: A sketch's share of equal coordinates may fall short of the similarity by this much (over four
#: standard deviations at 0.8) before a candidate is passed over.
SLACK = 0.08
#: Documents of usual length that one comparison block holds on a side; a document counts for more per this many shingles.
BLOCK, USUAL = 512, 2000
EMPTY = np.uint64(2**64 - 1)


def sketches(items: np.ndarray, owner: np.ndarray, n: int, bins: int = BINS) -> np.ndarray:
    """Sketches of ``n`` sets, one row of ``bins`` hashes each; ``owner`` names the set of each item."""
    out = np.full((n, bins), EMPTY)
    flat = out.reshape(-1)
    for turn in range(2 * bins):
        if not len(items):
            break
        hashes = mixed(items, 16 + turn)
        bin_ = ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64) if turn < bins else turn - bins
        place = owner * bins + bin_
        free = flat[place] == EMPTY
        np.minimum.at(flat, place[free], hashes[free])
        open_ = (out == EMPTY).any(axis=1)[owner]
        items, owner = items[open_], owner[open_]
    return out


def _sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, in a row, and the set sizes."""
    hashes, bounds = shingle_hashes(*word_hashes(*text_bytes(texts)), width)
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.array([len(s) for s in sets], np.int64)


def _list(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values.view(np.int64)))


def _sketched(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            items, sizes = _sets(batch.column(1), width)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            keys = [np.zeros(len(sizes), np.uint64) for _ in range(2)]
            for seed, key in enumerate(keys):
                np.add.at(key, owner, mixed(items, 3 + seed))
            rows = sketches(items, owner, len(sizes))
            bands = rows[:, :BANDS * BAND].reshape(len(rows), BANDS, BAND)
            factors = mixed(np.arange(BAND, dtype=np.uint64), 5) | np.uint64(1)
            joined = mixed((bands * factors).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64), 6)
            codes = np.concatenate([rows.astype(np.uint8), joined.astype("<u4").view(np.uint8)], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), *(pa.array(k.view(np.int64)) for k in keys),
                 _list(joined.reshape(-1), np.full(len(rows), BANDS)),
                 pa.array([c.tobytes() for c in codes], pa.binary())],
                ["id", "size", "key", "key2", "bands", "codes"])
    return run


def _shingled(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), _list(*_sets(batch.column(1), width))], ["id", "shingles"])
    return run


def _codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sketches in a byte a coordinate, and short hashes of their bands."""
    codes = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BINS + 4 * BANDS)
    return codes[:, :BINS], np.ascontiguousarray(codes[:, BINS:]).view("<u4")


def _alike(x: np.ndarray, y: np.ndarray, n: int, m: np.ndarray, percent: int) -> np.ndarray:
    """Which sketches ``y`` of sets of ``m`` items may belong to sets as similar as wanted to the one of ``n`` items with sketch ``x``."""
    fit = np.flatnonzero(np.minimum(m, n) * 100 >= percent * np.maximum(m, n))
    return fit[(y[fit] == x).sum(axis=1) >= (percent / 100 - SLACK) * BINS]


def _similar(percent: int):
    """Pairs whose sketches and sizes allow the wanted similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m = (batch.column(i).to_numpy() for i in (2, 3))
            x, y = (_codes(batch.column(i))[0] for i in (4, 5))
            fit = (np.minimum(m, n) * 100 >= percent * np.maximum(m, n)) & ((x == y).sum(axis=1) >= (percent / 100 - SLACK) * BINS)
            yield batch.select([0, 1]).filter(pa.array(fit))
    return run


def _first_met(band: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether a document with the bands ``x`` meets those with the bands ``y`` in no earlier band than ``band``."""
    return ~(x[:band] == y[:, :band]).any(axis=1)


def _promising(percent: int):
    """Members of a block that may be similar to a member of another component whom they meet here first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                place = batch.column(0)[row]["place"].as_py()
                (a, one, n, x, u), (b, two, m, y, v) = (
                    (*(part.field(i).to_numpy() for i in range(3)), *_codes(part.field(3))) for part in (batch.column(i)[row].values for i in (1, 2)))
                left, right = np.zeros(len(a), bool), np.zeros(len(b), bool)
                for i in range(len(a)):
                    fit = _alike(x[i], y, n[i], m, percent)
                    fit = fit[(two[fit] != one[i]) & _first_met(place, u[i], v[fit])]
                    left[i], right[fit] = len(fit) > 0, True
                ids = np.union1d(a[left], b[right])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.full(len(ids), row))), pa.array(ids)], ["block", "id"])
    return run


def _joined(percent: int):
    """Links that join the components of a block's members: from each component to the smallest it is joined with."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                place, members = batch.column(0)[row]["place"].as_py(), batch.column(1)[row].values
                part, sizes = (members.field(i).to_numpy() for i in (1, 2))
                codes, bands = _codes(members.field(3))
                flat, ends = members.field(4).flatten().to_numpy(), np.append(0, np.cumsum(members.field(4).value_lengths().to_numpy()))
                group = part.copy()
                for i in range(len(part) - 1):
                    rest = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
                    rest = rest[_alike(codes[i], codes[rest], sizes[i], sizes[rest], percent)]
                    rest = rest[_first_met(place, bands[i], bands[rest])]
                    if not len(rest):
                        continue
                    own = np.sort(flat[ends[i]:ends[i + 1]])
                    others = np.concatenate([flat[ends[j]:ends[j + 1]] for j in rest])
                    found = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
                    shared = np.add.reduceat(found, np.append(0, np.cumsum(sizes[rest]))[:-1], dtype=np.int64)
                    linked = rest[100 * shared >= percent * (sizes[i] + sizes[rest] - shared)]
                    if len(linked):
                        joined = np.append(group[linked], group[i])
                        group[np.isin(group, joined)] = joined.min()
                moved = np.unique(np.stack([part, group])[:, part != group], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(moved[0]), pa.array(moved[1])], ["a", "b"])
    return run


def _overlapping(percent: int):
    """Pairs whose full shingle sets reach the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for row in range(batch.num_rows):
                left, right = (batch.column(i)[row].values.to_numpy() for i in (2, 3))
                both = np.concatenate([left, right])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep[row] = 100 * shared >= percent * (len(both) - shared)
            yield batch.select([0, 1]).filter(pa.array(keep))
    return run


def _compared(pairs: DataFrame, near: DataFrame, percent: int) -> DataFrame:
    """Those of the given ``pairs`` of ids whose sketches allow the wanted similarity."""
    return (pairs.toDF("a", "b").join(near.toDF("a", "n", "x"), "a").join(near.toDF("b", "m", "y"), "b")
            .select("a", "b", "n", "m", "x", "y").mapInArrow(_similar(percent), "a long, b long"))


def _full_sets(texts: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """All shingles of the documents among ``ids`` (saved, distinct)."""
    return saved(only_ids(texts, ids, "id").mapInArrow(_shingled(width), "id long, shingles array<long>"))


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links among the candidate ``pairs``, confirmed on the full sets of the documents they name."""
    pairs = saved(pairs.distinct())
    sets = _full_sets(texts, saved(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()), width)
    return (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
            .select("a", "b", "left", "right").mapInArrow(_overlapping(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Words stand between ASCII white space, A-Z lower-cased; a text with fewer than ``width`` words
    is one shingle.  Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, itself included) and ``kept`` (it is that smallest id).

    Null, empty and blank texts have no shingles and link with nothing.  A row without id is kept
    with a null component.  Rows that share an id are taken for one document.  Other columns of
    ``docs`` are not read.

    Equal sets are joined first by their hash.  Of the others, members of a band's bucket are
    compared with the bucket's smallest id, which links most of a large group at a cost that grows
    with its size alone; then only pairs that could still join two components are compared, in
    blocks of bounded size that report one link for each component they join.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = saved(texts.mapInArrow(_sketched(width), "id long, size long, key long, key2 long, bands array<long>, codes binary"))
    sets = rows.where("size > 0 and id is not null")
    classes = sets.groupBy("key", "key2").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    same = (sets.select("id", "key", "key2").join(classes.where("first < last"), ["key", "key2"])
            .where("id > first").select(F.col("id").alias("a"), F.col("first").alias("b")))
    first = saved(sets.select("id", "size", "bands", "codes").join(classes.select(F.col("first").alias("id")), "id", "left_semi"))

    weight = F.greatest(F.lit(1), F.ceil(F.col("size") / USUAL)).alias("weight")
    members = first.select("id", weight, F.posexplode("bands").alias("place", "band"))
    # Buckets with the same members lead to the same comparisons, so the one of the earliest band is enough.
    shared = (members.groupBy("place", "band").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count("*").alias("n"),
                                                   F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("content"))
              .where("least < most").groupBy("least", "most", "n", "content").agg(F.min(F.struct("place", "band")).alias("bucket")))
    members = saved(members.join(shared.select("bucket.*", "least"), ["place", "band"]))
    # Sketches are wide, so only those of the documents that a step names are shuffled.
    near = lambda ids: only_ids(first.select("id", "size", "codes"), saved(ids.select("id").distinct()), "id")
    leaders = members.where("id > least").select("id", "least").distinct()
    links = saved(_verified(_compared(leaders, near(members), percent), texts, width, percent))

    parts = connected_components(links)
    placed = saved(members.join(parts.withColumnRenamed("node", "id"), "id", "left")
                   .select("place", "band", "id", "weight", F.coalesce("component", "id").alias("part")))
    # A pair across components has an end outside the bucket's largest one, so only those ends meet all members.
    open_ = (placed.groupBy("place", "band", "part").agg(F.sum("weight").alias("n")).groupBy("place", "band")
             .agg(F.sum("n").alias("n"), F.max(F.struct("n", "part")).alias("home")).where("n > home.n")
             .select("place", "band", F.col("home.part").alias("home"), F.ceil((F.col("n") - F.col("home.n")) / BLOCK).alias("rows"),
                     F.ceil(F.col("n") / BLOCK).alias("columns")))
    meeting = saved(placed.join(open_, ["place", "band"]))
    dealt = meeting.join(near(meeting), "id")
    member = F.struct("id", "part", "size", "codes")
    of = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).alias("i" if blocks == "rows" else "j")
    each = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)).alias("i" if blocks == "rows" else "j")
    none = F.lit(None).cast(dealt.select(member.alias("m")).schema["m"].dataType)
    blocks = (dealt.where("part != home").select("place", "band", of("rows"), each("columns"), member.alias("left"), none.alias("right"))
              .union(dealt.select("place", "band", each("rows"), of("columns"), none.alias("left"), member.alias("right")))
              .groupBy(F.struct("place", "band", "i", "j").alias("block")).agg(F.collect_list("left").alias("left"), F.collect_list("right").alias("right")))
    block = "block struct<place:int,band:long,i:long,j:long>"
    # Only members with a prospect bring their full sets; what they find stays in the block but for one link a component.
    hopeful = saved(blocks.mapInArrow(_promising(percent), f"{block}, id long"))
    sets = _full_sets(texts, saved(hopeful.select("id").distinct()), width)
    component = F.coalesce("component", "id").alias("part")
    more = (hopeful.join(near(hopeful), "id").join(parts.withColumnRenamed("node", "id"), "id", "left").join(sets, "id")
            .groupBy("block").agg(F.collect_list(F.struct("id", component, "size", "codes", "shingles")).alias("members"))
            .mapInArrow(_joined(percent), "a long, b long"))

    groups = connected_components(same.union(links).union(more)).toDF("id", "component")
    return (rows.select("id", "size").join(groups, "id", "left")
            .select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"),
                    F.col("component").isNull().alias("kept")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words at a similarity of 0.8."""
    return near_duplicates(table(spark, folder, "documents"), width=4)
