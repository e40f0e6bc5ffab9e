"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

import datetime
import math
import os

import duckdb

TABLES = [
    "access_lines", "word_lines", "exam_scores", "site_lines", "purchases", "topic_records",
    "partial_counts", "file_lines", "file_manifest", "departments", "topic_commits",
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_sql(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def rows_of_df(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(df, base, sql):
    got = sorted(rows_of_df(df), key=repr)
    want = sorted(rows_of_sql(base, sql), key=repr)
    if got != want:
        sgot, swant = set(got), set(want)
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; "
            f"unexpected {[r for r in got if r not in swant][:5]}; "
            f"missing {[r for r in want if r not in sgot][:5]}"
        )
