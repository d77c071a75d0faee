"""Age banding of the person dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands as (lowest age, highest age, label); the last band is open-ended.
AGE_BANDS: tuple[tuple[int, int | None, str], ...] = (
    (0, 0, "Menor a 1 año"),
    (1, 4, "1-4 años"),
    (5, 9, "5-9 años"),
    (10, 14, "10-14 años"),
    (15, 19, "15-19 años"),
    (20, 29, "20-29 años"),
    (30, 39, "30-39 años"),
    (40, 49, "40-49 años"),
    (50, 59, "50-59 años"),
    (60, 69, "60-69 años"),
    (70, 79, "70-79 años"),
    (80, 89, "80-89 años"),
    (90, None, "90+ años"),
)

# Age groups as (lowest age, label), in order.
AGE_GROUPS: tuple[tuple[int, str], ...] = (
    (0, "Infantil"),
    (15, "Juvenil"),
    (30, "Adulto"),
    (60, "Adulto Mayor"),
)

MAX_AGE = 110


def _by_lower_bound(age: Column, bounds: list[tuple[int, object]]) -> Column:
    # Built from the lowest bound outwards, so the highest bound is tested first.
    expr = None
    for low, value in sorted(bounds, key=lambda b: b[0]):
        cond = age >= low
        expr = F.when(cond, F.lit(value)) if expr is None else F.when(cond, F.lit(value)).otherwise(expr)
    return F.when(age.isNotNull(), expr)


def age_band(age: Column) -> Column:
    """Band label of an age; null for a null age."""
    return _by_lower_bound(age, [(lo, label) for lo, _, label in AGE_BANDS])


def band_floor(age: Column) -> Column:
    """Lowest age of the band holding ``age`` (orders bands)."""
    return _by_lower_bound(age, [(lo, lo) for lo, _, _ in AGE_BANDS])


def age_group(age: Column) -> Column:
    """``Infantil`` under 15, ``Juvenil`` 15-29, ``Adulto`` 30-59, ``Adulto Mayor`` 60+."""
    return _by_lower_bound(age, list(AGE_GROUPS))


def age_decade(age: Column) -> Column:
    """Decade label ``0s``, ``10s``, ... ``110s``."""
    return F.when(age.isNotNull(),
                  F.concat((F.floor(age / 10) * 10).cast("int").cast("string"), F.lit("s")))
