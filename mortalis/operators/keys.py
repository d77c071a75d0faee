"""Surrogate keys for dimension rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_keys(df: DataFrame, natural_key: Sequence[str], key_name: str,
                existing: DataFrame | None = None) -> DataFrame:
    """Gives each row an integer key, keeping keys already given in ``existing``.

    Rows whose natural key is in ``existing`` reuse its key; new rows are
    numbered in natural-key order above the current maximum.  Numbering runs
    over the new rows of a dimension only, which is bounded by the size of
    its domain (communes, diagnosis codes), never by the number of deaths.
    """
    natural_key = list(natural_key)
    if existing is None:
        w = Window.orderBy(*natural_key)
        return df.withColumn(key_name, F.row_number().over(w).cast("int")).select(key_name, *df.columns)
    known = existing.select(*natural_key, key_name)
    kept = df.join(known, natural_key, "inner")
    fresh = df.join(known, natural_key, "left_anti")
    top = existing.agg(F.max(key_name)).first()[0] or 0
    w = Window.orderBy(*natural_key)
    numbered = fresh.withColumn(key_name, (F.row_number().over(w) + F.lit(top)).cast("int"))
    return kept.select(key_name, *df.columns).unionByName(numbered.select(key_name, *df.columns))
