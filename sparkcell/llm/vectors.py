"""Vectors in blocks: which vectors count, and packing many into one row."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(column: str) -> Column:
    """True for vectors that are not null, have only finite components, and are not zero."""
    whole = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(whole & F.exists(column, lambda x: x != 0), F.lit(False))


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def packed(rows: DataFrame, by: list[str], pack: Callable[[pd.DataFrame], dict], schema: str) -> DataFrame:
    """One row for each group of ``by``, which must be small enough for one task's memory."""
    kinds = dict(rows.dtypes)

    def one(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{**{name: group[name].iloc[0] for name in by}, **pack(group)}])

    return rows.groupBy(*by).applyInPandas(one, ", ".join([*(f"{name} {kinds[name]}" for name in by), schema]))
