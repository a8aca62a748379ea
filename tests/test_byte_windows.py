"""Byte windows give exactly the lines that begin in them, and nothing else of a file is read."""

from __future__ import annotations

import io
import json
import random

import pytest

from revlens.operators import jsonl
from revlens.sources import byte_windows


class Recorded(io.BytesIO):
    """A file that remembers which bytes were read."""

    def __init__(self, data):
        super().__init__(data)
        self.spans = []

    def read(self, size=-1):
        at = self.tell()
        data = super().read(size)
        self.spans.append((at, at + len(data)))
        return data


@pytest.mark.parametrize("seed", range(40))
def test_lines_of_a_window(seed):
    rng = random.Random(seed)
    lines = [rng.choice([b"", b"x", "é\r".encode() * rng.randrange(9), b"y" * rng.randrange(12000)]) for _ in range(rng.randrange(1, 12))]
    data = b"\n".join(lines) + b"\n" * rng.randrange(2)
    starts = [i for i in range(len(data)) if i == 0 or data[i - 1:i] == b"\n"]
    for _ in range(30):
        start = rng.randrange(len(data) + 1)
        stop = min(len(data), start + rng.choice([1, 7, 500, 9000]))
        expected = [(i, data[i:].split(b"\n")[0]) for i in starts if start <= i < stop]
        file = Recorded(data)
        assert list(zip(*byte_windows.lines_from(file, start, stop))) == expected
        end = max([stop, *(i + len(line) + 1 for i, line in expected)])
        assert all(a >= start - 1 and b < end + byte_windows.STEP for a, b in file.spans if a < b)


def test_estimate_from_files(spark, tmp_path):
    rng = random.Random(5)
    share = {1: 0.1, 2: 0.05, 3: 0.1, 4: 0.25, 5: 0.5}
    for name in ("a.jsonl", "b c.jsonl"):
        # Made-up reviews, some of them cut off.
        rows = [json.dumps({"rating": r, "text": "z" * rng.randrange(300)}) for r in rng.choices(list(share), share.values(), k=20000)]
        (tmp_path / name).write_text("".join((row if rng.random() < 0.99 else row[:9]) + "\n" for row in rows))
    (tmp_path / "a.manifest.json").write_text('{"rating": 1}\n' * 1000)
    (tmp_path / "empty.jsonl").write_text("")
    windows = byte_windows.place_windows(spark, str(tmp_path), window_bytes=5000)
    assert windows.count() == 64 and all(0 < w.stop - w.start <= 5000 for w in windows.collect())
    got = jsonl.rating_share_estimate(byte_windows.read_windows(windows)).collect()
    m = got[0].sampled_reviews
    assert [r.rating for r in got] == [1, 2, 3, 4, 5] and 1000 < m < 4000 and {r.sampled_reviews for r in got} == {m}
    assert all(abs(r.estimated_share - share[r.rating]) < 2 / m ** 0.5 for r in got)
    again = jsonl.rating_share_estimate(byte_windows.read_windows(windows.repartition(7))).collect()
    assert again == got


def test_estimate_without_reviews(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text("[]\n\n{}\n")
    got = jsonl.rating_share_estimate(byte_windows.read_windows(byte_windows.place_windows(spark, str(tmp_path)))).collect()
    assert [tuple(r) for r in got] == [(i, 0, None) for i in range(1, 6)]
