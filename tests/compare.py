"""Comparing a Spark result with reference rows as multisets."""

import json
import math
from datetime import datetime, timezone

import duckdb

from mediahouse.sources.tables import SCHEMAS

# Columns holding JSON text that compares as a JSON value.
JSON_COLUMNS = {"request"}


def norm(value, column=None):
    if value is None:
        return None
    if column in JSON_COLUMNS:
        return json.dumps(json.loads(value), sort_keys=True)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(value))
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return ("ts", value.astimezone(timezone.utc).isoformat())
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(norm(r[c], c) for c in cols) for r in df.collect()]


def reference_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(norm(v, c) for v, c in zip(row, cols)) for row in rel.fetchall()]


def key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_same_rows(df, folder, sql, ordered=False):
    got_cols, got = spark_rows(df)
    want_cols, want = reference_rows(folder, sql)
    assert got_cols == want_cols, (got_cols, want_cols)
    if not ordered:
        got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
