"""Frequency tables, top-k and per-column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unpivot_columns(df: DataFrame, columns: Sequence[str], name: str = "columna",
                    value: str = "valor") -> DataFrame:
    """One row per input row and column: ``(name, value)`` with the value as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value))
                      for c in columns])
    return df.select(F.inline(pairs))


def measures_to_rows(agg_row: DataFrame, names: Sequence[str], label: str, measure: str,
                     position: str | None = None) -> DataFrame:
    """Turns a one-row frame of per-column measures into one row per column."""
    items = []
    for i, c in enumerate(names, start=1):
        fields = [F.lit(c).alias(label), F.col(c).alias(measure)]
        if position:
            fields.insert(0, F.lit(i).alias(position))
        items.append(F.struct(*fields))
    return agg_row.select(F.inline(F.array(*items)))


def value_counts(df: DataFrame, keys: Sequence[str], count_name: str = "n") -> DataFrame:
    """Frequency of each key combination; rows with a null key are dropped."""
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def top_k(counts: DataFrame, measure: str, keys: Sequence[str], k: int = 10,
          rank_name: str = "posicion") -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties broken by keys ascending.

    ``orderBy().limit()`` plans a per-task top-k (TakeOrderedAndProject), so
    only ``k`` rows per task cross the network.
    """
    order: list[Column] = [F.desc(measure)] + [F.col(c).asc() for c in keys]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def non_null_profile(df: DataFrame) -> DataFrame:
    """Each column in order with its number of non-null values."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns])
    return measures_to_rows(counts, df.columns, "columna", "no_nulos", position="posicion")


def row_hash(df: DataFrame) -> Column:
    """64-bit hash of every column of a row, to group identical lines.  The hash function
    skips nulls, so which columns are null is hashed too."""
    return F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])
