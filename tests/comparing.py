"""Compare results with the DuckDB statement that states them."""

import duckdb
import pandas as pd


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("contact_log", "features_train", "features_test", "new_clients"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    """Order-insensitive, type-tolerant form: numbers as doubles rounded to 6 places."""
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if s.dtype.kind in "fiub" or str(s.dtype) in ("Int64", "Int32", "Int16", "Int8", "boolean"):
            df[c] = s.astype("float64").round(6)
        df[c] = df[c].astype(object).where(df[c].notna(), None)
    out = df.astype(str)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    a, b = normalise(actual), normalise(expected)
    diff = (a != b).any(axis=1)
    assert not diff.any(), f"{int(diff.sum())} rows differ, e.g.\n{a[diff].head()}\n{b[diff].head()}"
