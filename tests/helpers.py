"""Comparison helpers for Spark results against DuckDB or dense NumPy versions."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd


def normalise_frame(pdf: pd.DataFrame, key: list[str], decimals: int = 6) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        if pd.api.types.is_float_dtype(out[c]):
            out[c] = out[c].round(decimals) + 0.0
        elif pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c], utc=True)
        elif len(out) and isinstance(out[c].iloc[0], datetime.date):
            out[c] = pd.to_datetime(out[c], utc=True)
        elif pd.api.types.is_integer_dtype(out[c]) or pd.api.types.is_bool_dtype(out[c]):
            out[c] = out[c].astype("int64")
    return out.sort_values(key).reset_index(drop=True)


def assert_same_rows(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, key: list[str],
                     decimals: int = 6) -> None:
    cols = list(ref_pdf.columns)
    a = normalise_frame(spark_pdf[cols], key, decimals)
    b = normalise_frame(ref_pdf[cols], key, decimals)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for c in cols:
        left, right = a[c].to_numpy(), b[c].to_numpy()
        if np.issubdtype(np.asarray(left).dtype, np.floating):
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=10 ** -decimals, err_msg=c)
        else:
            mism = [(x, y) for x, y in zip(left, right) if not (x == y or (pd.isna(x) and pd.isna(y)))]
            assert not mism, f"column {c} differs, e.g. {mism[:3]}"
