"""Typing and conforming of raw register text into warehouse values.

Every function returns a Column and is safe under ANSI mode: unreadable
text becomes null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts found in the register, tried in this order.
DATE_FORMATS: tuple[str, ...] = ("yyyy-MM-dd", "dd/MM/yyyy")

# Sex labels of the warehouse, in key order (persona_id = age * 3 + position).
SEX_LABELS: tuple[str, ...] = ("Hombre", "Mujer", "No especificado")
UNKNOWN_SEX = "No especificado"

# Place types of the warehouse, in key order (lugar_id = position).
PLACE_TYPES: tuple[str, ...] = ("Hospital o Clínica", "Domicilio", "Otro", "No especificado")
UNKNOWN_PLACE = "No especificado"
OTHER_PLACE = "Otro"
HEALTH_FACILITY = "Hospital o Clínica"

# COVID-19 case types by conformed ICD-10 code; any other code is "Relacionado".
CASE_TYPES: dict[str, str] = {"U071": "Confirmado", "U072": "Sospechoso"}
RELATED_CASE = "Relacionado"

# Age units: 1 means years; 2, 3 and 4 (months, days, hours) mean under one year.
AGE_UNIT_YEARS = "1"
AGE_UNITS_UNDER_ONE_YEAR: tuple[str, ...] = ("2", "3", "4")


# Text accepted as an integer: optional sign and decimal digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Text accepted as a number: decimal digits with an optional point and exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_int(text: Column) -> Column:
    """Integer from trimmed text, null when the text is not an integer or overflows."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_whole_number(text: Column) -> Column:
    """Integer from trimmed numeric text such as ``85`` or ``85.0``; null unless whole."""
    t = F.trim(text)
    as_double = F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))
    as_int = as_double.try_cast("int")
    return F.when(as_int.cast("double") == as_double, as_int)


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Date from trimmed text in one of ``formats``; impossible dates are null."""
    trimmed = F.trim(text)
    return F.coalesce(*[F.try_to_date(trimmed, f) for f in formats])


def conform_sex(text: Column) -> Column:
    """``Hombre`` or ``Mujer`` ignoring case and outer spaces, else ``No especificado``."""
    key = F.upper(F.trim(text))
    expr = F.lit(UNKNOWN_SEX)
    for label in reversed(SEX_LABELS[:2]):
        expr = F.when(key == label.upper(), F.lit(label)).otherwise(expr)
    return expr


def age_in_years(unit: Column, amount: Column) -> Column:
    """Age in whole years: the amount for unit 1, 0 for units under a year, else null."""
    u = F.trim(unit)
    return (F.when(u == AGE_UNIT_YEARS, parse_whole_number(amount))
            .when(u.isin(*AGE_UNITS_UNDER_ONE_YEAR), F.lit(0)))


def conform_code(text: Column) -> Column:
    """ICD-10 code trimmed, upper-cased and without dots (``u07.1`` -> ``U071``)."""
    return F.regexp_replace(F.upper(F.trim(text)), r"\.", "")


def case_type(code: Column) -> Column:
    """COVID-19 case type of a conformed code; null for a null code."""
    expr = F.lit(RELATED_CASE)
    for c, label in CASE_TYPES.items():
        expr = F.when(code == c, F.lit(label)).otherwise(expr)
    return F.when(code.isNotNull(), expr)


def place_type(raw_label: Column, mapped_type: Column) -> Column:
    """Place type from an exact-label lookup: null raw label gives ``No especificado``,
    an unknown label ``Otro``."""
    return (F.when(raw_label.isNull(), F.lit(UNKNOWN_PLACE))
            .otherwise(F.coalesce(mapped_type, F.lit(OTHER_PLACE))))


def sex_position(sex: Column) -> Column:
    """1-based position of a conformed sex label."""
    expr = F.lit(None).cast("int")
    for i, label in reversed(list(enumerate(SEX_LABELS, start=1))):
        expr = F.when(sex == label, F.lit(i)).otherwise(expr)
    return expr


def place_position(place: Column) -> Column:
    """1-based position of a place type (the place key)."""
    expr = F.lit(None).cast("int")
    for i, label in reversed(list(enumerate(PLACE_TYPES, start=1))):
        expr = F.when(place == label, F.lit(i)).otherwise(expr)
    return expr


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def mean_half_up(total: Column, count: Column, scale: int, precision: int) -> Column:
    """Exact mean ``total / count`` rounded half up to ``scale`` decimals.

    The division is done in decimals with 18 fractional digits, so the final
    rounding sees the exact quotient rather than a binary double.
    """
    q = total.cast("decimal(20,0)") / count.cast("decimal(20,0)")
    return F.round(q, scale).cast(f"decimal({precision},{scale})")
