"""Jobs compared with expected-result SQL run by DuckDB over the same parquet tables.

Both the regular small tables and the ``odd`` copy (nulls, repeated rows and
repeated keys) are checked.
"""

import datetime as dt
import glob
import os

import duckdb
import pandas as pd
import pytest

from shelfcast.plans import ingest


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        col = out[c]
        if isinstance(col.dtype, pd.DatetimeTZDtype):
            out[c] = col.dt.tz_convert("UTC").dt.tz_localize(None)
        elif col.dtype == object and col.map(lambda v: isinstance(v, dt.date)).any():
            out[c] = pd.to_datetime(col)
        elif pd.api.types.is_datetime64_any_dtype(col):
            out[c] = pd.to_datetime(col).astype("datetime64[ns]")
        elif pd.api.types.is_bool_dtype(col) or pd.api.types.is_numeric_dtype(col):
            out[c] = col.astype("float64")
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[ns]")
    return out.sort_values(list(out.columns), na_position="first").reset_index(drop=True)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_quarantine_matches_expected_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    ingest.ingest_movements(spark, data_dir)
    got = ingest.landed_quarantine(spark, data_dir).toPandas()
    want = duck(data_dir, ingest.QUARANTINE_SQL)
    assert len(want) > 0 or folder == "sf0.001"
    pd.testing.assert_frame_equal(normalized(got), normalized(want))
