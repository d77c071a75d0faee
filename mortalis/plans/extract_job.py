"""The extraction job: raw register file in, COVID-19 cohort export out.

It reads the semicolon-delimited register with a declared all-text schema,
keeps every line whose cause columns mention COVID-19, writes those lines
as UTF-8 comma-separated text with a header (replacing an earlier export)
and reports the cohort total, lines per year, top demographics and top
causes, computed from the export itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortalis.functions.conform import parse_int, parse_whole_number
from mortalis.operators import profiles
from mortalis.operators.register import extract_cohort
from mortalis.sources import register_csv as rc

# Names the year column may carry in a delivered file.
YEAR_COLUMNS: tuple[str, ...] = ("AÑO", "ANIO")


@dataclass(frozen=True)
class ExtractReport:
    export: DataFrame
    total: DataFrame
    by_year: DataFrame | None
    top_demographics: DataFrame | None
    top_causes: DataFrame | None


def _present(df: DataFrame, *names: str) -> bool:
    return all(n in df.columns for n in names)


def report_cohort(cohort: DataFrame, k: int = 10) -> ExtractReport:
    """The script's summaries; a summary whose columns are missing is skipped."""
    total = cohort.agg(F.count(F.lit(1)).alias("lineas"))
    year_col = next((c for c in YEAR_COLUMNS if c in cohort.columns), None)
    by_year = None
    if year_col:
        years = cohort.select(parse_int(F.col(f"`{year_col}`")).alias("anio"))
        by_year = profiles.value_counts(years, ["anio"], "defunciones").orderBy("anio")
    demo = None
    if _present(cohort, "SEXO_NOMBRE", "EDAD_CANT", "NOMBRE_REGION"):
        d = cohort.select(F.col("SEXO_NOMBRE").alias("sexo_nombre"),
                          parse_whole_number(F.col("EDAD_CANT")).alias("edad_cant"),
                          F.col("NOMBRE_REGION").alias("nombre_region"))
        keys = ["sexo_nombre", "edad_cant", "nombre_region"]
        demo = profiles.top_k(profiles.value_counts(d, keys, "defunciones"), "defunciones", keys, k)
    causes = None
    if _present(cohort, "GLOSA_SUBCATEGORIA_DIAG1"):
        c = cohort.select(F.col("GLOSA_SUBCATEGORIA_DIAG1").alias("glosa_subcategoria_diag1"))
        keys = ["glosa_subcategoria_diag1"]
        causes = profiles.top_k(profiles.value_counts(c, keys, "defunciones"), "defunciones", keys, k)
    return ExtractReport(cohort, total, by_year, demo, causes)


def run_covid_extract(spark: SparkSession, source_path: str, export_path: str,
                      encoding: str = rc.SOURCE_ENCODING, sep: str = rc.SOURCE_SEP) -> ExtractReport:
    """Reads the register at ``source_path``, exports the cohort to ``export_path`` and
    reports on what was exported."""
    records = rc.read_register_csv(spark, source_path, sep, encoding)
    rc.write_csv_export(extract_cohort(records), export_path)
    return report_cohort(rc.read_csv_export(spark, export_path))
