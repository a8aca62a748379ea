"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from revlens.session import build_session

RAW_TABLES = ["raw_reviews", "raw_products", "review_jsonl", "review_updates"]


def data_root(scale: str = "sf0.01") -> str:
    """Folder of one scale of the test tables; the parent folder comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="revlens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="revlens-tests-")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("revlens.work.dir", os.path.join(scratch, "work"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    return data_root("odd")


RAW_REVIEW_COLUMNS = ("line_no long, category string, rating string, title string, text string, asin string, "
                      "parent_asin string, user_id string, timestamp string, helpful_vote string, "
                      "verified_purchase string")


def raw_review(line_no, rating="5.0", title="Quiet fan", text="Cools my desk", asin="B7FAN00001", parent_asin="B0FAN00001",
               user_id="READER42", timestamp="1580515200000", helpful_vote="2", verified="true",
               category="Electronics"):
    """One raw review row; the default review is made up for the tests."""
    return (line_no, category, rating, title, text, asin, parent_asin, user_id, timestamp, helpful_vote, verified)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            return tuple(sorted(zip(v["key"], v["value"])))
        return tuple(sorted(v.items()))
    return v


def spark_rows(df) -> list[tuple]:
    """Rows of a Spark DataFrame, timestamps as epoch microseconds, sorted."""
    from pyspark.sql import functions as F
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    rows = [tuple(_norm_value(v) for v in r) for r in df.select(cols).collect()]
    return sorted(rows, key=repr)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    """Rows of a DuckDB statement in the given column order, timestamps as epoch microseconds."""
    rel = con.sql(sql)
    types = dict(zip(rel.columns, [str(t) for t in rel.types]))
    cols = [f'epoch_us("{c}") AS "{c}"' if types[c].startswith("TIMESTAMP") else f'"{c}"' for c in columns]
    rows = [tuple(_norm_value(v) for v in r) for r in con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()]
    return sorted(rows, key=repr)
