"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

VIEWS = ("statuses", "post_store", "training_lines", "lexicon_lines", "watch_terms")


def duck(data_dir: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{data_dir}/{v}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (np.floating,)):
        return norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    return v


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def as_bag(rows: list[dict], columns: list[str]) -> Counter:
    return Counter(tuple(norm(r[c]) for c in columns) for r in rows)


def assert_same(spark_df, data_dir: str, sql: str, skip_keys: set | None = None) -> None:
    """Equal multisets of rows; rows whose (user_id, tweet_id) is in
    `skip_keys` are left out on both sides."""
    columns = spark_df.columns
    got_rows = spark_rows(spark_df)
    want_rows = duck(data_dir, sql)
    if skip_keys:
        got_rows = [r for r in got_rows if (r["user_id"], r["tweet_id"]) not in skip_keys]
        want_rows = [r for r in want_rows if (r["user_id"], r["tweet_id"]) not in skip_keys]
    assert want_rows == [] or set(want_rows[0]) == set(columns), (sorted(want_rows[0]), columns)
    got, want = as_bag(got_rows, columns), as_bag(want_rows, columns)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected;\n"
            f" unexpected: {extra}\n missing: {missing}"
        )
