"""Vectorised word and shingle hashes of Arrow text columns, used inside tasks.

A word hash is a polynomial over the word's bytes, taken as a difference of running sums, so
that a whole batch of texts is hashed with a few array operations and no loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of text handled at once; bounds the arrays below to a few tens of MB.
SLICE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers; a bijection for each seed."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) % 2**64)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    x ^= x >> np.uint64(32)
    return x


#: A random number for each byte; A-Z share those of a-z.
CODES = mixed(np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint64), 1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n."""
    if len(_powers["up"]) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the bounds of each text; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, data = texts.buffers()
    bounds = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], text: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts in column ``text`` of each hold about ``most`` bytes; no text is cut."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def keep_rows(docs: DataFrame, text: str, wanted: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Rows of ``docs``, all columns, whose text ``wanted`` says yes to; no join brings rows and verdicts together."""
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, place):
            yield batch.filter(pa.array(wanted(batch.column(place)), pa.bool_()))
    return docs.mapInArrow(run, docs.schema)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word between ASCII white space, A-Z lower-cased, and where each text's words begin."""
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    gap = SPACES[data]
    stops = np.append(np.flatnonzero(gap | edge[:-1]), len(data))
    hashes, places, begin = [], [], 0
    while begin < len(data):
        end = int(stops[np.searchsorted(stops, min(begin + SLICE_BYTES, len(data)))])
        g, e = gap[begin:end], edge[begin:end + 1]
        first = np.flatnonzero(~g & (np.append(True, g[:-1]) | e[:-1]))
        last = np.flatnonzero(~g & (np.append(g[1:], True) | e[1:])) + 1
        up, down = powers(end - begin)
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(CODES[data[begin:end]] * up, out=sums[1:])
        hashes.append(mixed((sums[last] - sums[first]) * down[first]))
        places.append(first + begin)
        begin = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``width`` words of a text; a shorter text counts as one run."""
    counts = np.diff(bounds)
    end = np.repeat(bounds[1:], counts)
    place = np.arange(len(words))
    runs = np.zeros(len(words), np.uint64)
    for k in range(width):
        inside = place + k < end
        runs[inside] += words[place[inside] + k] * np.uint64(2 * pow(BASE, k + 1, 2**63) + 1)
    whole = (place + width <= end) | ((place == np.repeat(bounds[:-1], counts)) & (np.repeat(counts, counts) < width))
    return mixed(runs[whole], 2), np.append(0, np.cumsum(whole))[bounds]
