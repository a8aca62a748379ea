"""Packing of tokenised documents into sequences of fixed length, by best fit in certified partitions.

Pieces are dealt to partitions of bounded size and each partition is packed by best-fit
decreasing.  A lower bound from dual-feasible functions certifies partitions that can't do with
fewer sequences; of those without room for a whole sequence, all but the loosest one are settled.
Elsewhere only full sequences are.  The other pieces are dealt anew, so that partitions with gaps
exchange them, and packed again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.tables import saved, table
from revlens.llm.token_ids import token_ids
from revlens.llm.words import slices

#: Bytes of text that are tokenised at a time: many, as each word that they share is then looked up once.
TEXT_BYTES = 1 << 21
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", sequence_id long, offset long"


def _pieces(path: str, capacity: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, TEXT_BYTES):
            rows = []
            encoded = token_ids(path).encode([text or "" for text in batch.column(1).to_pylist()])
            for doc, ids in zip(batch.column(0).to_pylist(), encoded):
                ids = np.append(ids, np.uint32(end))
                bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, id_column: str = "doc_id", text_column: str = "text",
                 end: int = 0) -> DataFrame:
    """Token ids of each text and an ``end`` id after them, in pieces of at most ``capacity``; only longer documents are cut.

    The first piece of a cut document takes what the others, all of them full, leave over.
    """
    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(_pieces(vocabulary, capacity, end), PIECES))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The bin and the place in it of each item, and the number of bins.

    Bit ``r`` of ``room`` is set while some bin has ``r`` left, so the tightest fit is the lowest set bit from the item's length on.
    """
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: dict[int, list[int]] = {}
    room = used = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fits = room >> length
        if fits:
            left = length + (fits & -fits).bit_length() - 1
            bin_ = by_room[left].pop()
            if not by_room[left]:
                room &= ~(1 << left)
        else:
            left, bin_, used = capacity, used, used + 1
        bins[item], places[item] = bin_, capacity - left
        by_room.setdefault(left - length, []).append(bin_)
        if left > length:
            room |= 1 << (left - length)
    return bins, places, used


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that the items need: the largest total of several dual-feasible functions.

    One function counts items over ``capacity - k`` as whole bins and drops those under ``k``; the
    other rounds each item's share of a bin down to multiples of 1 / k.
    """
    counts, sizes = np.bincount(lengths, minlength=capacity + 1), np.arange(capacity + 1)
    best = -(-int(counts @ sizes) // capacity)
    for k in range(1, capacity // 2 + 1, max(1, capacity // 256)):
        value = np.where(sizes > capacity - k, capacity, np.where(sizes < k, 0, sizes))
        best = max(best, -(-int(counts @ value) // capacity))
    for k in range(1, 64):
        scaled = (k + 1) * sizes
        # Exact multiples keep their share; everything else is rounded down to k steps.
        value = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        best = max(best, -(-int(counts @ value) // (k * capacity)))
    return best


def _packed(capacity: int, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pieces = batch.column(1)[row].values
                lengths = pieces.field("length").to_numpy()
                bins, places, used = best_fit_decreasing(lengths, capacity)
                fills = np.bincount(bins, lengths, used)
                settled = fills == capacity
                if used == fewest_bins(lengths, capacity) and used * capacity - fills.sum() < capacity:
                    settled |= np.arange(used) != fills.argmin()
                settled |= last
                number = (batch.column(0)[row].as_py() << 32) + bins
                yield pa.RecordBatch.from_arrays([*pieces.flatten(), pa.array(number), pa.array(places), pa.array(settled[bins])],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "settled"])
    return run


def pack(pieces: DataFrame, capacity: int, per_partition: int = 20_000, rounds: int = 6) -> DataFrame:
    """Put pieces into as few sequences of ``capacity`` tokens as certified best fit finds: adds ``sequence_id`` and ``offset``.

    Offsets of a sequence run from 0 without gaps.  Sequence numbers are unique but not
    consecutive.  Full pieces are sequences of their own.  Repeated rows and null ids are packed
    like any other; an empty table gives an empty result.
    """
    pieces = saved(pieces)
    done = [pieces.where(F.col("length") == capacity)
            .select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    open_, offset = pieces.where(F.col("length") < capacity), 0
    for turn in range(rounds):
        count = open_.count()
        if not count:
            break
        parts = -(-count // per_partition)
        last = parts == 1 or turn == rounds - 1
        columns = [F.col(c) for c in pieces.columns]
        # Neighbours by length go to different partitions, so each gets the same mix of lengths.
        part = offset + F.pmod(F.monotonically_increasing_id(), F.lit(parts))
        dealt = (open_.sortWithinPartitions("length").withColumn("part", part)
                 .groupBy("part").agg(F.collect_list(F.struct(*columns)).alias("pieces")))
        packed = saved(dealt.mapInArrow(_packed(capacity, last), PACKED + ", settled boolean"))
        done.append(packed.where("settled").drop("settled"))
        open_, offset = packed.where("not settled").select(*columns), offset + parts
        if last:
            break
    result = done[0]
    for part in done[1:]:
        result = result.union(part)
    return result


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenise and pack all documents; ``vocabulary`` is a tokenizer file, by default the one in the folder TOKENIZER_DIR names.

    A null text counts as empty and so is a piece of one token, its end.  A special token
    that is written out in a text gets its own id.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(token_pieces(docs, vocabulary, capacity), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"))
