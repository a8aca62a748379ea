"""Lines from seeded byte windows of large text files; the rest of the files is never read.

Spark lists the files and deals out the windows, and each task opens a file at its windows only.
Paths may name any store that Arrow's file systems reach (local disk, HDFS, S3, Google storage).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes read at a time to complete a window's last line.
STEP = 4096


def place_windows(spark: SparkSession, path: str, segments: int = 32, window_bytes: int = 1 << 20, seed: int = 59990,
                  glob: str = "*.jsonl") -> DataFrame:
    """One window (``path``, ``start``, ``stop``) in each of ``segments`` equal parts of every file under ``path``.

    The last segment takes the remainder.  A window is ``window_bytes`` long, or an eighth of its
    segment where that is less.  Places depend on the seed and the file's length alone, so a copy of
    a file gives the same sample.  Empty segments have no window.
    """
    if segments < 1 or window_bytes < 1:
        raise ValueError("segments and window_bytes must be positive")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
             .load(path).select("path", "length"))
    div = lambda a, b: F.call_function("div", a, F.lit(b))
    cut = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.lit(segments - 1))).alias("segment"))
    cut = cut.withColumn("begin", F.col("segment") * div(F.col("length"), segments))
    end = F.when(F.col("segment") == segments - 1, F.col("length")).otherwise(F.col("begin") + div(F.col("length"), segments))
    cut = cut.withColumn("size", end - F.col("begin")).where("size > 0")
    cut = cut.withColumn("window", F.least(F.lit(window_bytes), div(F.col("size") + 7, 8)))
    start = F.col("begin") + F.pmod(F.xxhash64(F.lit(seed), "length", "segment"), F.col("size") - F.col("window") + 1)
    return cut.select("path", start.alias("start"), (start + F.col("window")).alias("stop"))


def lines_from(file: BinaryIO, start: int, stop: int) -> tuple[list[int], list[bytes]]:
    """Offsets and whole lines that begin at a byte from ``start`` up to, not including, ``stop``."""
    at = max(start - 1, 0)
    file.seek(at)
    data = file.read(stop - at)
    # A line begins after a newline, so the byte before the window tells whether one begins with it.
    first = data.find(b"\n") + 1 if start else 0
    if (start and not first) or first >= len(data):
        return [], []
    parts = [data[first:]]
    while not parts[-1].endswith(b"\n"):
        more = file.read(STEP)
        if not more:
            break
        parts.append(more[:more.find(b"\n") + 1] or more)
    lines = b"".join(parts).removesuffix(b"\n").split(b"\n")
    offsets, at = [], at + first
    for line in lines:
        offsets.append(at)
        at += len(line) + 1
    return offsets, lines


def _opened(path: str) -> pa.NativeFile:
    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem().open_input_file("/" + (rest or path).lstrip("/"))
    host, _, name = rest.lstrip("/").partition("/")
    store, base = fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{host}/")
    return store.open_input_file(f"{base.rstrip('/')}/{name}")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for window in batch.to_pylist():
            with _opened(window["path"]) as file:
                offsets, lines = lines_from(file, window["start"], window["stop"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([window["path"]] * len(lines), pa.string()), pa.array(offsets, pa.int64()),
                 pa.array([line.decode("utf-8", "replace") for line in lines], pa.string())], ["path", "byte_offset", "line"])


def read_windows(windows: DataFrame) -> DataFrame:
    """Lines (``path``, ``byte_offset``, ``line``) that begin in one of the ``windows``, each whole, however long."""
    return windows.repartition("path", "start").mapInArrow(_read, "path string, byte_offset long, line string")
