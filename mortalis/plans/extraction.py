"""Queries of the extraction script: the COVID-19 cohort and its summaries.

Each function takes a Spark session and the folder holding the register
tables and returns a DataFrame; none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortalis.functions.conform import parse_int, parse_whole_number
from mortalis.operators import profiles
from mortalis.operators.register import extract_cohort, type_register
from mortalis.sources.tables import read_table

# Categorical source fields whose raw values drive label conforming.
CATEGORICAL_FIELDS: tuple[str, ...] = ("sexo_nombre", "edad_tipo", "lugar_defuncion",
                                       "nombre_region", "capitulo_diag1")


def cohort(spark: SparkSession, base_dir: str, literal: bool = False) -> DataFrame:
    return extract_cohort(read_table(spark, base_dir, "death_records"), literal=literal)


def cohort_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of register lines in the cohort (lines, not deaths)."""
    return cohort(spark, base_dir).agg(F.count(F.lit(1)).alias("lineas"))


def cohort_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort lines per year field, years ascending; unreadable years left out."""
    years = cohort(spark, base_dir).select(parse_int(F.col("anio")).alias("anio"))
    return profiles.value_counts(years, ["anio"], "defunciones").orderBy("anio")


def top_demographics(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Most frequent (sex, age amount, region) combinations among cohort lines."""
    df = cohort(spark, base_dir).select(
        "sexo_nombre", parse_whole_number(F.col("edad_cant")).alias("edad_cant"), "nombre_region")
    keys = ["sexo_nombre", "edad_cant", "nombre_region"]
    counts = profiles.value_counts(df, keys, "defunciones")
    return profiles.top_k(counts, "defunciones", keys, k).select(*keys, "defunciones", "posicion")


def top_causes(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Most frequent main-cause labels among cohort lines, exactly as written."""
    keys = ["glosa_subcategoria_diag1"]
    counts = profiles.value_counts(cohort(spark, base_dir).select(*keys), keys, "defunciones")
    return profiles.top_k(counts, "defunciones", keys, k)


def cohort_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cohort's columns in order with their non-null counts."""
    return profiles.non_null_profile(cohort(spark, base_dir))


def literal_keyword_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort with the code keywords taken literally (``u07.1`` needs a real dot)."""
    return cohort(spark, base_dir, literal=True)


def raw_label_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of every raw value of the categorical fields, null included.

    One scan: each line is unpivoted into one row per field, then counted
    with a partial (map-side) aggregate.
    """
    records = read_table(spark, base_dir, "death_records")
    pairs = profiles.unpivot_columns(records, CATEGORICAL_FIELDS)
    return pairs.groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("lineas"))


def typed_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every register line typed and conformed."""
    return type_register(read_table(spark, base_dir, "death_records"),
                         read_table(spark, base_dir, "place_labels"))
