"""Line tables read from JSON-lines files carry exact byte offsets in file order."""

from __future__ import annotations

import json

from revlens import schemas
from revlens.operators import jsonl
from revlens.sources import jsonl_files


def test_line_table_offsets_and_order(spark, tmp_path):
    folder = tmp_path / "reviews"
    folder.mkdir()
    expected = {}
    for f in range(3):
        # Review-like records, some non-ASCII, one malformed line (made up for the test).
        lines = [json.dumps({"rating": 5.0, "text": "é" * (i % 7) + "x" * (i * 13 % 200), "parent_asin": f"B{i}"})
                 for i in range(400)] + ["{'bad': 1}", ""]
        data = "".join(line + "\n" for line in lines).encode()
        (folder / f"part-{f}.jsonl").write_bytes(data)
        off, exp = 0, []
        for line in lines:
            exp.append((off, line))
            off += len(line.encode()) + 1
        expected[f"part-{f}.jsonl"] = exp
    (folder / "part-0.manifest.json").write_text('{"rows": 400}\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        table = jsonl_files.read_line_table(spark, str(folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {}
    for r in sorted(table, key=lambda r: r["line_id"]):
        got.setdefault(r["file_name"], []).append((r["byte_offset"], r["line"]))
    for name, exp in expected.items():
        assert got[name] == exp
    assert sorted(r["line_id"] for r in table) == list(range(len(table)))
    data_only = jsonl.data_lines(jsonl_files.read_line_table(spark, str(folder)))
    assert data_only.filter("file_name like '%manifest%'").count() == 0
    records = jsonl_files.read_jsonl(spark, str(folder), schemas.RAW_REVIEWS.__class__(
        [f for f in schemas.RAW_REVIEWS.fields if f.name in ("rating", "parent_asin")]))
    assert records.filter("parent_asin is not null").count() == 1200
