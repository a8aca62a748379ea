"""Jobs over raw review source lines (JSON lines files).

The input is a line table ``(line_id, file_name, byte_offset, line)``: every
physical line of every source file with its byte offset.  Only files whose
name ends in ``.jsonl`` hold review records; manifests beside them are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.jsonl import parse_review_line
from revlens.functions.parse import parse_rating
from revlens.operators.dedup import keep_first
from revlens.operators.rows import side_by_side
from revlens.schemas import REVIEW_TEXT_FIELDS

DATA_FILE_SUFFIX = ".jsonl"


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines of review data files only (manifests and other files are skipped)."""
    return lines.filter(F.col("file_name").endswith(DATA_FILE_SUFFIX))


def line_end(line_col: str = "line", offset_col: str = "byte_offset"):
    """Offset just past the line's newline: offset + UTF-8 length + 1."""
    return F.col(offset_col) + F.octet_length(line_col) + 1


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines with the strict parse of each line in column ``p``."""
    return data_lines(lines).withColumn("p", parse_review_line(F.col("line")))


def review_records(parsed: DataFrame) -> DataFrame:
    """One row per line that is a JSON object, with the nine review fields as text."""
    return parsed.filter(F.col("p.is_object")).select(
        "line_id", "file_name", *[F.col(f"p.{c}").alias(c) for c in REVIEW_TEXT_FIELDS])


def tolerant_read_stats(parsed: DataFrame) -> DataFrame:
    """Per data file: all lines, lines that are JSON objects and the malformed rest."""
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("p.is_object")).alias("parsed_lines"),
        F.count_if(~F.col("p.is_object")).alias("malformed_lines"))


def require_well_formed(parsed: DataFrame) -> None:
    """Strict mode: raise at the first malformed line (lowest line_id)."""
    bad = parsed.filter(~F.col("p.is_object")).orderBy("line_id").select("line_id", "file_name").limit(1).collect()
    if bad:
        raise ValueError(f"malformed JSON line {bad[0]['line_id']} in {bad[0]['file_name']}")


def head_byte_sample(lines: DataFrame, byte_count: int) -> DataFrame:
    """Per data file, the complete lines inside its first ``byte_count`` bytes."""
    if byte_count <= 0:
        raise ValueError("byte_count must be positive")
    return data_lines(lines).filter(line_end() <= byte_count).select("line_id", "file_name", "byte_offset", "line")


def require_every_file_sampled(lines: DataFrame, sample: DataFrame) -> None:
    """Raise when some data file keeps no line in ``sample``."""
    files = data_lines(lines).select("file_name").distinct()
    empty = files.join(sample.select("file_name").distinct(), "file_name", "left_anti").limit(1).collect()
    if empty:
        raise ValueError(f"no complete line fits the sample of {empty[0]['file_name']}")


def canonical_dedup(parsed: DataFrame) -> DataFrame:
    """JSON-object lines with one line per canonical record: the lowest line_id, unchanged."""
    objects = parsed.filter(F.col("p.is_object")).select(
        "line_id", "file_name", "line", F.col("p.canonical_digest").alias("digest"))
    return keep_first(objects, ["digest"], ["line_id"], ["line_id", "file_name", "line"]).select(
        "line_id", "file_name", "line")


def _digest_chunk(i: int):
    return F.conv(F.substring(F.sha2(F.col("line"), 256), 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)")


def sample_manifest(parsed: DataFrame, saved: DataFrame, parameters: str) -> DataFrame:
    """Provenance row for a deduplicated sample.

    ``content_digest`` is four 60-bit sums (mod 2^60) of chunks of each saved
    line's SHA-256, so it depends only on the set of saved lines, never on
    their order, files or partitioning.
    """
    raw = parsed.agg(F.count_if(F.col("p.is_object")).alias("raw_rows"))
    mod = F.lit(1 << 60).cast("decimal(38,0)")
    sums = saved.agg(
        F.count(F.lit(1)).alias("saved_rows"),
        F.coalesce(F.sum(F.octet_length("line") + 1), F.lit(0)).cast("bigint").alias("saved_bytes"),
        *[F.coalesce(F.sum(_digest_chunk(i)), F.lit(0).cast("decimal(38,0)")).alias(f"_d{i}") for i in range(4)])
    digest = F.concat(*[F.lpad(F.lower(F.conv(F.pmod(F.col(f"_d{i}"), mod).cast("string"), 10, 16)), 15, "0")
                        for i in range(4)])
    return side_by_side(raw, sums).select(
        "raw_rows", "saved_rows", (F.col("raw_rows") - F.col("saved_rows")).alias("duplicate_rows_removed"),
        "saved_bytes", digest.alias("content_digest"),
        F.current_timestamp().alias("created_at"), F.lit(parameters).alias("parameters"))


def review_key_counts(parsed: DataFrame) -> DataFrame:
    """Reviews per trimmed product key; keys that are not non-blank JSON strings are missing."""
    return (parsed.filter(F.col("p.product_key").isNotNull())
            .groupBy(F.col("p.product_key").alias("parent_asin"))
            .agg(F.count(F.lit(1)).alias("review_count")))


def review_key_totals(parsed: DataFrame) -> DataFrame:
    """One row: total data lines, malformed lines and object lines without a usable key."""
    return parsed.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(~F.col("p.is_object")).alias("malformed_lines"),
        F.count_if(F.col("p.is_object") & F.col("p.product_key").isNull()).alias("missing_key_lines"))


def segment_windows(lines: DataFrame, ranges: int, range_bytes: int, seed: int) -> DataFrame:
    """One seeded byte window per segment of every data file.

    Each file is cut into ``ranges`` equal segments (the last takes the
    remainder) and one window of ``range_bytes`` is placed inside each at a
    hash-derived offset.  The table has files x ranges rows.
    """
    if ranges < 1:
        raise ValueError("ranges must be at least 1")
    sizes = data_lines(lines).groupBy("file_name").agg(F.max(line_end()).alias("file_bytes"))
    width = F.call_function("div", F.col("file_bytes"), F.lit(ranges))
    win = sizes.withColumn("segment", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(ranges - 1).cast("bigint")))) \
        .withColumn("width", width)
    seg_start = F.col("segment") * F.col("width")
    seg_len = F.when(F.col("segment") == ranges - 1, F.col("file_bytes") - seg_start).otherwise(F.col("width"))
    slack = seg_len - range_bytes + 1
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col("file_name"), F.col("segment")), slack)
    return win.select("file_name", "segment", "width", seg_len.alias("segment_bytes"),
                      (seg_start + pick).alias("window_start"))


def segment_sample(lines: DataFrame, ranges: int = 32, range_bytes: int = 1 << 20, seed: int = 59990) -> DataFrame:
    """Lines that begin inside one seeded window per file segment, each whole.

    The fragment at each window's start is dropped even when it is a whole
    line; the last line is read on to its end, so a line's length doesn't keep
    it out.  Empty lines are dropped.  Lines meet their window by an equi-join
    on (file, segment of the line's offset).
    """
    if range_bytes <= 0:
        raise ValueError("range_bytes must be positive")
    windows = segment_windows(lines, ranges, range_bytes, seed)
    too_small = windows.filter(F.col("segment_bytes") <= range_bytes).limit(1).collect()
    if too_small:
        raise ValueError(f"range_bytes must be smaller than every segment ({too_small[0]['file_name']})")
    data = data_lines(lines)
    sizes = windows.select("file_name", "width").distinct()
    located = data.join(sizes, "file_name").withColumn(
        "segment", F.least(F.call_function("div", F.col("byte_offset"), F.col("width")), F.lit(ranges - 1)))
    joined = located.join(windows.select("file_name", "segment", "window_start"), ["file_name", "segment"])
    keep = ((F.col("byte_offset") > F.col("window_start"))
            & (F.col("byte_offset") < F.col("window_start") + range_bytes)
            & (F.octet_length("line") > 0))
    return joined.filter(keep).select("line_id", "file_name", "byte_offset", "line")


def rating_share_estimate(sampled: DataFrame) -> DataFrame:
    """Per star rating its share of the ``sampled`` lines that are reviews with a valid rating; always five rows.

    With m such lines the error of a share is about 1/sqrt(m) at most; without any the shares are NULL.
    """
    parsed = sampled.select(parse_review_line(F.col("line")).alias("p"))
    rating = parsed.select(parse_rating(F.col("p.rating")).alias("rating"))
    counts = rating.agg(F.count("rating").alias("m"), *[F.count_if(F.col("rating") == r).alias(f"n{r}") for r in range(1, 6)])
    rows = [F.struct(F.lit(r).cast("tinyint").alias("rating"), F.col("m").alias("sampled_reviews"),
                     F.try_divide(F.col(f"n{r}"), F.col("m")).alias("estimated_share")) for r in range(1, 6)]
    return counts.select(F.inline(F.array(*rows)))
