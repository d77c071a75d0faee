"""Cohort search: which register lines mention COVID-19 in a cause column."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords of the extraction rule, in the order the register's analysts use them.
COVID_KEYWORDS: tuple[str, ...] = ("covid", "coronavirus", "sars-cov", "u07.1", "u07.2")

# Fragments that mark a cause column by name (upper-cased names).
CAUSE_TOKENS: tuple[str, ...] = ("DIAG", "GLOSA", "CATEGORIA")

# Text a missing value takes inside the search text.
MISSING_TEXT = "nan"


def cause_columns(columns: Iterable[str], tokens: Sequence[str] = CAUSE_TOKENS) -> list[str]:
    """Columns, in their original order, whose upper-cased name holds a cause token."""
    return [c for c in columns if any(t in c.upper() for t in tokens)]


def search_text(columns: Sequence[str]) -> Column:
    """Lower-cased values joined by one space; a null reads as ``nan``.

    ``concat_ws`` alone would skip nulls and join neighbours that are not
    adjacent in the line, so every value is coalesced first.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(MISSING_TEXT)) for c in columns]
    return F.lower(F.concat_ws(" ", *parts))


# Regex syntax besides the dot; keywords using it are kept as written.
_PATTERN_SYNTAX = set("^$*+?()[]{}|\\")


def _tokens(keyword: str, literal: bool) -> list[str]:
    """A keyword as regex atoms: escaped characters, or ``.`` kept as a wildcard."""
    return [re.escape(ch) if literal or ch != "." else "." for ch in keyword.lower()]


def _factor(node: dict) -> str:
    # A node marked as a keyword end matches already (the search is unanchored),
    # so longer keywords sharing it as a prefix add nothing.
    if None in node:
        return ""
    parts = [atom + _factor(child) for atom, child in node.items()]
    return parts[0] if len(parts) == 1 else "(?:" + "|".join(parts) + ")"


def keyword_pattern(keywords: Sequence[str] = COVID_KEYWORDS, literal: bool = False) -> str:
    """Regular expression matching any keyword anywhere in the text.

    By default the dot of a keyword stands for any single character
    (``u07x1`` matches ``u07.1``, ``u071`` does not); with ``literal=True``
    every keyword must appear as plain text.  Keywords are merged on shared
    prefixes (``co(?:vid|ronavirus)``), which matches the same texts as the
    plain alternation with fewer branch attempts per character.
    """
    if not literal and any(ch in _PATTERN_SYNTAX for k in keywords for ch in k):
        return "(?s)(?:" + "|".join(k.lower() for k in keywords) + ")"
    trie: dict = {}
    for k in keywords:
        node = trie
        for atom in _tokens(k, literal):
            node = node.setdefault(atom, {})
        node[None] = {}
    return "(?s)" + _factor(trie)


def matches_keywords(text: Column, keywords: Sequence[str] = COVID_KEYWORDS,
                     literal: bool = False) -> Column:
    """True where ``text`` contains one of the keywords; null text never matches."""
    return F.coalesce(text.rlike(keyword_pattern(keywords, literal)), F.lit(False))


def cohort_condition(columns: Iterable[str], keywords: Sequence[str] = COVID_KEYWORDS,
                     literal: bool = False, tokens: Sequence[str] = CAUSE_TOKENS) -> Column:
    """Predicate of the cohort over a frame with the given columns.

    Raises ``ValueError`` when no column name looks like a cause column, since
    an empty search text would silently select nothing.
    """
    cols = cause_columns(columns, tokens)
    if not cols:
        raise ValueError("no cause column (name containing %s) found" % ", ".join(tokens))
    return matches_keywords(search_text(cols), keywords, literal)
