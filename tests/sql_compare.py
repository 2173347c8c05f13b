"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ["ratings", "pairs", "businesses", "users", "checkins", "reviews", "tips", "photos",
          "rating_drops"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        kind = out[c].dtype.kind
        if kind == "f":
            out[c] = out[c].astype(float).round(6)
        elif kind in "iub":
            out[c] = out[c].astype("int64")
        else:
            out[c] = out[c].astype(str)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_matches_sql(result: DataFrame, sql: str, tables_dir: str) -> None:
    got = result.toPandas()
    expected = duck(tables_dir).execute(sql).df()
    assert list(got.columns) == list(expected.columns)
    for c in got.columns:
        if got[c].dtype.kind in "fiub" and expected[c].dtype.kind in "fiub":
            kind = "float" if "f" in (got[c].dtype.kind, expected[c].dtype.kind) else "int64"
            got[c] = got[c].astype(kind)
            expected[c] = expected[c].astype(kind)
    g, e = normalize(got), normalize(expected)
    assert len(g) == len(e)
    pd.testing.assert_frame_equal(g, e, check_dtype=False)
