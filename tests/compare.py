"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["lecturas", "puntuaciones_lecturas", "lecturas_crudas", "alertas_tiempo_real", "resultados_anomalias", "datos_normalizados",
          "parametros_escalador", "bosque_nodos", "bosque_meta"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        elif s.dtype == object and len(s) and any(hasattr(v, "isoformat") for v in s.dropna().head(5)):
            out[c] = pd.to_datetime(s).astype("datetime64[us]").astype(str).where(s.notna(), None)
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = pd.to_numeric(s, errors="coerce").astype("float64")
        else:
            out[c] = s.astype(object).where(s.notna(), None)
    return out


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    keys = pd.DataFrame(index=df.index)
    for c in df.columns:
        s = df[c]
        if s.dtype == "float64":
            keys[c] = s.round(6).fillna(np.inf).map(lambda v: f"{v:+.6e}" if np.isfinite(v) else str(v))
        else:
            keys[c] = s.map(lambda v: "￿" if v is None else str(v))
    return keys


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-9) -> None:
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g, e = _normalize(got), _normalize(expected)
    g = g.iloc[_sort_key(g).apply(tuple, axis=1).argsort(kind="stable")].reset_index(drop=True)
    e = e.iloc[_sort_key(e).apply(tuple, axis=1).argsort(kind="stable")].reset_index(drop=True)
    for c in g.columns:
        a, b = g[c], e[c]
        if a.dtype == "float64" and b.dtype == "float64":
            both_nan = a.isna() & b.isna()
            same_inf = (a == b)
            close = np.isclose(a.to_numpy(), b.to_numpy(), rtol=rtol, atol=atol)
            bad = ~(both_nan | same_inf | close)
            assert not bad.any(), f"column {c}: {pd.DataFrame({'got': a[bad], 'expected': b[bad]}).head()}"
        else:
            bad = ~((a.isna() & b.isna()) | (a.astype(str) == b.astype(str)))
            assert not bad.any(), f"column {c}: {pd.DataFrame({'got': a[bad], 'expected': b[bad]}).head()}"
