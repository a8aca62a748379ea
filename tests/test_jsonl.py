"""Strict JSON-line parsing, canonical dedup, byte-window sampling and manifests."""

from __future__ import annotations

import pytest

from revlens.functions.jsonl import parse_line
from revlens.operators import jsonl

LINES = [
    ("reviews-0.jsonl", '{"rating": 5.00, "title": "caf\\u00e9", "parent_asin": " B1 ", "verified_purchase": true}'),
    ("reviews-0.jsonl", '{"verified_purchase":true,"parent_asin":" B1 ","title":"café","rating":5.0}'),
    ("reviews-0.jsonl", '{"rating": 5, "title": "café", "parent_asin": " B1 ", "verified_purchase": true}'),
    ("reviews-0.jsonl", ""),
    ("reviews-0.jsonl", "{'rating': 5.0}"),
    ("reviews-0.jsonl", '{"rating": 5.0, "title": "trunc'),
    ("reviews-0.jsonl", "[1, 2]"),
    ("reviews-0.jsonl", "null"),
    ("reviews-0.jsonl", '{"a": 1} trailing'),
    ("reviews-1.jsonl", '{"parent_asin": 7, "timestamp": 99999999999999999999}'),
    ("reviews-1.jsonl", "{}"),
    ("reviews-0.manifest.json", '{"rows": 3}'),
]


def _lines(spark):
    rows, offsets = [], {}
    for i, (f, line) in enumerate(LINES):
        off = offsets.get(f, 0)
        rows.append((i, f, off, line))
        offsets[f] = off + len(line.encode()) + 1
    return spark.createDataFrame(rows, "line_id long, file_name string, byte_offset long, line string")


def test_parse_line_keeps_literals():
    p = parse_line('{"rating": 5.00, "timestamp": 1.7e12, "helpful_vote": "1", "verified_purchase": false}')
    assert p["is_object"] and p["rating"] == "5.00" and p["timestamp"] == "1.7e12"
    assert p["helpful_vote"] == "1" and p["verified_purchase"] == "false"
    assert not parse_line('{"a": NaN}')["is_object"]


def test_records_and_tolerant_counts(spark):
    parsed = jsonl.parsed_lines(_lines(spark))
    records = {r["line_id"]: r for r in jsonl.review_records(parsed).collect()}
    assert sorted(records) == [0, 1, 2, 9, 10]
    assert records[0]["rating"] == "5.00" and records[0]["title"] == "café" and records[9]["timestamp"] == "99999999999999999999"
    stats = {r["file_name"]: r for r in jsonl.tolerant_read_stats(parsed).collect()}
    assert (stats["reviews-0.jsonl"]["parsed_lines"], stats["reviews-0.jsonl"]["malformed_lines"]) == (3, 6)
    assert "reviews-0.manifest.json" not in stats
    with pytest.raises(ValueError):
        jsonl.require_well_formed(parsed)


def test_canonical_dedup_keeps_first_and_separates_kinds(spark):
    parsed = jsonl.parsed_lines(_lines(spark))
    kept = sorted(r["line_id"] for r in jsonl.canonical_dedup(parsed).collect())
    assert kept == [0, 2, 9, 10]   # line 1 equals line 0 up to order, spacing and escapes; 5 differs from 5.0
    manifest = jsonl.sample_manifest(parsed, jsonl.canonical_dedup(parsed), "p").first()
    assert (manifest["raw_rows"], manifest["saved_rows"], manifest["duplicate_rows_removed"]) == (5, 4, 1)
    shuffled = jsonl.sample_manifest(parsed, jsonl.canonical_dedup(parsed).repartition(3), "p").first()
    assert shuffled["content_digest"] == manifest["content_digest"]


def test_key_counts(spark):
    parsed = jsonl.parsed_lines(_lines(spark))
    assert {r["parent_asin"]: r["review_count"] for r in jsonl.review_key_counts(parsed).collect()} == {"B1": 3}
    totals = jsonl.review_key_totals(parsed).first()
    assert (totals["total_lines"], totals["malformed_lines"], totals["missing_key_lines"]) == (11, 6, 2)


def test_head_sample_counts_whole_lines(spark):
    lines = _lines(spark)
    kept = jsonl.head_byte_sample(lines, 100).collect()
    assert all(r["byte_offset"] + len(r["line"].encode()) + 1 <= 100 for r in kept)
    with pytest.raises(ValueError):
        jsonl.head_byte_sample(lines, 0)


def _window_lines(spark, text_lines):
    rows, off = [], 0
    for i, line in enumerate(text_lines):
        rows.append((i, "f.jsonl", off, line))
        off += len(line.encode()) + 1
    return spark.createDataFrame(rows, "line_id long, file_name string, byte_offset long, line string")


def test_segment_windows_are_reproducible_and_inside_segments(spark):
    lines = _window_lines(spark, ["y" * 69] * 90)      # 6,300 bytes in one file
    w1 = sorted(r["window_start"] for r in jsonl.segment_windows(lines, 7, 64, 5).collect())
    w2 = sorted(r["window_start"] for r in jsonl.segment_windows(lines, 7, 64, 5).collect())
    assert w1 == w2
    for i, s in enumerate(w1):
        assert 900 * i <= s <= 900 * (i + 1) - 64


def test_window_keeps_lines_that_begin_in_it(spark):
    texts = [f'{{"n":{i}}}' for i in range(40)]
    lines = _window_lines(spark, texts)
    found = sorted(r["line"] for r in jsonl.segment_sample(lines, ranges=2, range_bytes=60, seed=3).collect())
    content = "".join(t + "\n" for t in texts)
    expected = []
    for start in [r["window_start"] for r in jsonl.segment_windows(lines, 2, 60, 3).collect()]:
        begin, end = content.index("\n", start) + 1, content.index("\n", start + 60 - 1)
        expected += content[begin:end].split("\n")
    assert len(found) >= 8 and found == sorted(expected)


def test_lines_longer_than_a_window_are_drawn(spark):
    lines = _window_lines(spark, ['{"n":1}', '{"text":"%s"}' % ("x" * 500)] * 40)
    drawn = [jsonl.segment_sample(lines, ranges=8, range_bytes=100, seed=seed).collect() for seed in range(5)]
    assert {len(r["line"]) for rows in drawn for r in rows} == {7, 511}


def test_bronze_sample_equals_byte_level_windows(spark, root):
    from revlens.plans import queries
    from revlens.sources import tables
    lines = tables.read_review_lines(spark, root)
    expected = set()
    for name, start in [(r["file_name"], r["window_start"]) for r in jsonl.segment_windows(lines, 8, 1024, 59990).collect()]:
        rows = lines.where(lines.file_name == name).orderBy("byte_offset").collect()
        content = "".join(r["line"] + "\n" for r in rows).encode()
        parts = content[content.index(b"\n", start) + 1:content.index(b"\n", start + 1024 - 1)].decode().split("\n")
        expected |= {parse_line(p)["canonical_digest"] for p in parts if parse_line(p)["is_object"]}
    sample = queries.bronze_review_sample(spark, root).collect()
    assert len(sample) > 20 and {parse_line(r["line"])["canonical_digest"] for r in sample} == expected


@pytest.mark.parametrize("value", ["1e99999999", "9" * 5000, "[" * 600 + "]" * 600, "1e" + "9" * 5000])
def test_any_valid_object_parses(value):
    parsed = parse_line('{"rating": %s}' % value)
    assert parsed["is_object"] and parsed["rating"] == value


def test_numbers_compare_exactly():
    digest = lambda number: parse_line('{"rating": %s}' % number)["canonical_digest"]
    assert digest("1.50") == digest("15e-1") == digest("0.0015E3") and digest("0.0") == digest("-0e9") and digest("100.0") == digest("1e2")
    assert digest("0.12345678901234567890123456789012") != digest("0.12345678901234567890123456789013")
    assert digest("1") != digest("1.0") and digest("1.5") != digest("-1.5")


def test_laws_on_the_test_tables(spark, root):
    from revlens.operators import products
    from revlens.plans import queries
    from revlens.sources import tables
    with pytest.raises(ValueError):
        queries.jsonl_tolerant_read(spark, root, strict=True)
    stats = queries.jsonl_tolerant_read(spark, root).collect()
    assert all(r["parsed_lines"] + r["malformed_lines"] == r["lines"] for r in stats)
    totals = jsonl.review_key_totals(jsonl.parsed_lines(tables.read_review_lines(spark, root))).first()
    keyed = sum(r["review_count"] for r in queries.review_key_counts(spark, root).collect())
    assert keyed + totals["missing_key_lines"] + totals["malformed_lines"] == totals["total_lines"]
    shard = products.shard_scan_totals(queries.shard_scan_stats(spark, root)).first()
    assert shard["source_rows"] == tables.read_raw_products(spark, root).count()
    assert shard["matching_rows"] <= shard["source_rows"]


@pytest.mark.parametrize("name", ["jsonl_review_read", "canonical_json_dedup", "fact_review_build_nfkc"])
def test_python_helpers_run_once(spark, root, name):
    from revlens.plans import queries
    plan = getattr(queries, name)(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
