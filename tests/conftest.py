import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from matchform.schemas import TABLES


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]")
               .appName("matchform-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
    return out


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key=None, tol=1e-9):
    """Compare two result tables as multisets of rows, floats within ``tol``."""
    actual, expected = _normalise(actual), _normalise(expected[list(actual.columns)])
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(key) if key else list(actual.columns)
    a = actual.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)
    e = expected.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in actual.columns:
        av, ev = a[c], e[c]
        if pd.api.types.is_float_dtype(av) or pd.api.types.is_float_dtype(ev):
            av = pd.to_numeric(av, errors="coerce").astype(float)
            ev = pd.to_numeric(ev, errors="coerce").astype(float)
            both_null = av.isna() & ev.isna()
            close = (av - ev).abs() <= tol * (1 + ev.abs())
            bad = ~(both_null | close)
        else:
            av = av.astype(object).where(av.notna(), None)
            ev = ev.astype(object).where(ev.notna(), None)
            bad = ~((av.isna() & ev.isna()) | (av == ev))
        assert not bad.any(), f"column {c} differs:\n{a[bad].head()}\n{e[bad].head()}"
