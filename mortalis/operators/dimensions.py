"""Builders of the warehouse dimensions.

Builders are pure functions of their inputs, so a load can be repeated
without duplicating or renumbering rows.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortalis.functions import calendar as cal
from mortalis.functions import conform, people
from mortalis.operators.keys import assign_keys
from mortalis.operators.lookup import bounded

CALENDAR_START = "2019-01-01"
CALENDAR_END = "2022-12-31"
POPULATION_YEAR = 2022


def dim_time(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END,
             holidays: DataFrame | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; none if reversed."""
    d0 = dt.date.fromisoformat(start)
    n = max((dt.date.fromisoformat(end) - d0).days + 1, 0)
    days = spark.range(n).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("d"))
    if holidays is not None:
        marks = bounded(holidays.select(F.col("fecha").alias("_f")).distinct())
        days = (days.join(marks, days["d"] == marks["_f"], "left")
                .withColumn("es_feriado", F.col("_f").isNotNull()).drop("_f"))
    else:
        days = days.withColumn("es_feriado", F.lit(False))
    d = F.col("d")
    return days.select(
        cal.date_key(d).alias("fecha_id"),
        d.alias("fecha_completa"),
        F.year(d).alias("anio"),
        F.month(d).alias("mes"),
        F.dayofmonth(d).alias("dia"),
        F.quarter(d).alias("trimestre"),
        cal.semester(d).alias("semestre"),
        cal.month_name(d).alias("nombre_mes"),
        cal.day_name(d).alias("nombre_dia"),
        cal.day_of_week(d).alias("dia_semana"),
        cal.is_weekend(d).alias("es_fin_semana"),
        F.col("es_feriado"),
        cal.week_of_year(d).alias("semana_anio"),
    )


def dim_person(spark: SparkSession, max_age: int = people.MAX_AGE) -> DataFrame:
    """Every age 0..max_age for each of the three sex labels (333 rows by default).

    Row ``i`` is age ``i // 3`` and sex position ``i % 3 + 1``, so
    ``persona_id = age * 3 + position = i + 1`` without any join.
    """
    n = len(conform.SEX_LABELS)
    i = F.col("id")
    age = (i / n).cast("int")
    pos = (i % n).cast("int")
    sex = F.element_at(F.array(*[F.lit(s) for s in conform.SEX_LABELS]), pos + 1)
    return spark.range((max_age + 1) * n).select(
        (i + 1).cast("int").alias("persona_id"),
        sex.alias("sexo"),
        age.alias("edad"),
        people.age_band(age).alias("rango_edad"),
        people.age_group(age).alias("grupo_etario"),
        people.age_decade(age).alias("decada_edad"),
    )


def latest_population(population: DataFrame) -> DataFrame:
    """One estimate per commune, year, sex and age group: the latest publication."""
    return (population.groupBy("codigo_comuna", "anio", "sexo", "grupo_etario")
            .agg(F.max_by("poblacion", "publicado").alias("poblacion")))


def commune_population(population: DataFrame) -> DataFrame:
    """Population per commune and year, summed over sexes and age groups."""
    return (latest_population(population).groupBy("codigo_comuna", "anio")
            .agg(F.sum("poblacion").alias("poblacion")))


def dim_location(communes: DataFrame, population: DataFrame, year: int = POPULATION_YEAR,
                 existing: DataFrame | None = None) -> DataFrame:
    """One row per commune with its ``year`` population and density."""
    pop = (commune_population(population).where(F.col("anio") == year)
           .select("codigo_comuna", F.col("poblacion").cast("int").alias("poblacion_estimada")))
    base = communes.select("codigo_comuna", "nombre_comuna", "codigo_region", "nombre_region",
                           "zona_geografica", "es_capital_regional", "superficie_km2")
    rows = base.join(pop, "codigo_comuna", "left")
    density = F.when(
        (F.col("superficie_km2") != 0) & F.col("poblacion_estimada").isNotNull(),
        F.round(F.col("poblacion_estimada").cast("decimal(20,2)") / F.col("superficie_km2"), 2),
    ).cast("decimal(10,2)")
    rows = rows.select("codigo_comuna", "nombre_comuna", "codigo_region", "nombre_region", "zona_geografica",
                       "es_capital_regional", "poblacion_estimada", "superficie_km2",
                       density.alias("densidad_poblacional"))
    return assign_keys(rows, ["codigo_comuna"], "ubicacion_id", existing)


def dim_diagnosis(candidates: DataFrame, icd_codes: DataFrame,
                  existing: DataFrame | None = None) -> DataFrame:
    """One row per distinct conformed main-cause code of the candidates."""
    codes = (candidates.where(F.col("codigo_diag").isNotNull())
             .select("codigo_diag").distinct()
             .withColumn("tipo_covid", conform.case_type(F.col("codigo_diag"))))
    icd = bounded(icd_codes.select(
        F.col("codigo_subcategoria").alias("_code"),
        F.col("capitulo").alias("capitulo_diag"), "glosa_capitulo", "codigo_grupo", "glosa_grupo",
        "codigo_categoria", "glosa_categoria", "codigo_subcategoria", "glosa_subcategoria"))
    rows = (codes.join(icd, codes["codigo_diag"] == icd["_code"], "left").drop("_code")
            .withColumn("es_causa_principal", F.lit(True)))
    return assign_keys(rows, ["codigo_diag"], "diagnostico_id", existing)


def dim_place(spark: SparkSession) -> DataFrame:
    """The four place types, keyed by position, with a health-facility flag."""
    rows = [(i, t, t == conform.HEALTH_FACILITY) for i, t in enumerate(conform.PLACE_TYPES, start=1)]
    return spark.createDataFrame(rows, "lugar_id int, tipo_lugar string, es_establecimiento_salud boolean")
