"""Joins against lookup tables whose size is checked before broadcasting."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are shipped whole to every task.  Commune,
# diagnosis, place and calendar lookups hold hundreds to a few tens of
# thousands of rows; anything larger is joined by shuffle.
BROADCAST_MAX_ROWS = 200_000


def bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
            basis: DataFrame | None = None) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the lookup turns out to be large; a large lookup is returned
    unmarked and Spark plans a shuffle join for it (adaptive execution may
    still switch to a broadcast once the real size is known).  ``basis`` is
    a source table with at least as many rows as ``df`` (a commune lookup
    for the commune dimension), counted instead of ``df`` itself so that a
    derived lookup is not computed twice.
    """
    source = basis if basis is not None else df
    decisions = _checked.setdefault(source, {})
    if max_rows not in decisions:
        decisions[max_rows] = source.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if decisions[max_rows] else df


# Size checks already made, per DataFrame object and row limit (a DataFrame is an
# immutable plan, so the same object always describes the same input); entries go
# with the object.
_checked: "weakref.WeakKeyDictionary[DataFrame, dict[int, bool]]" = weakref.WeakKeyDictionary()


def small(df: DataFrame) -> DataFrame:
    """Broadcast a frame whose size is bounded by construction (a fixed calendar,
    the 333 person rows, the four place types)."""
    return F.broadcast(df)
