"""Reports over the star schema: the two stored views and the summary tables.

Every function takes an object exposing ``fact`` and the five dimension
frames (``dim_tiempo``, ``dim_ubicacion``, ``dim_persona``,
``dim_diagnostico``, ``dim_lugar_defuncion``), either built in memory or
read from storage.  Dimensions are broadcast: their size is fixed by the
calendar, the person grid, the four place types, or checked on load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mortalis.functions.conform import mean_half_up
from mortalis.functions.people import band_floor
from mortalis.operators.lookup import bounded

# Dimensions whose size is fixed by construction: the calendar range, the
# 333-cell person grid and the four place types.
FIXED_SIZE_DIMS = frozenset({"dim_tiempo", "dim_persona", "dim_lugar_defuncion"})


def _dim(wh, name: str, *cols: str) -> DataFrame:
    """A dimension ready to join: broadcast when its size is fixed or checked.

    The commune dimension is checked against the commune lookup it is built
    from (or its own stored rows).  The diagnosis dimension, a distinct over
    the cohort's codes, is left to adaptive execution, which broadcasts it
    once its measured size is small and keeps a shuffle join otherwise.
    """
    df = getattr(wh, name).select(*cols)
    if name in FIXED_SIZE_DIMS:
        return F.broadcast(df)
    if name == "dim_ubicacion":
        return bounded(df, basis=getattr(wh, "communes", None))
    return df


def facts(wh) -> DataFrame:
    """Fact rows for reports that do not read the diagnosis key.

    A warehouse built in memory offers them without the diagnosis lookup, so
    such reports never build the diagnosis dimension; a stored fact already
    carries the key and is used as it is.
    """
    core = getattr(wh, "fact_core", None)
    return core if core is not None else wh.fact


def star(wh, time=(), location=(), person=(), diagnosis=(), place=()) -> DataFrame:
    """Fact joined to the requested attributes of each dimension (inner joins)."""
    df = wh.fact if diagnosis else facts(wh)
    if time:
        df = df.join(_dim(wh, "dim_tiempo", "fecha_id", *[c for c in time if c != "anio"]), "fecha_id")
    if location:
        df = df.join(_dim(wh, "dim_ubicacion", "ubicacion_id", *location), "ubicacion_id")
    if person:
        df = df.join(_dim(wh, "dim_persona", "persona_id", *person), "persona_id")
    if diagnosis:
        df = df.join(_dim(wh, "dim_diagnostico", "diagnostico_id", *diagnosis), "diagnostico_id")
    if place:
        df = df.join(_dim(wh, "dim_lugar_defuncion", "lugar_id", *place), "lugar_id")
    return df


def _sex_counts(cast: str = "bigint"):
    return (F.count_if(F.col("sexo") == "Hombre").cast(cast),
            F.count_if(F.col("sexo") == "Mujer").cast(cast))


def daily_summary(wh) -> DataFrame:
    """Deaths, mean age (4 decimals), men and women per date, region and commune."""
    df = star(wh, time=("fecha_completa", "mes", "nombre_mes"),
              location=("nombre_region", "nombre_comuna"), person=("sexo",))
    men, women = _sex_counts()
    return (df.groupBy("fecha_completa", "anio", "mes", "nombre_mes", "nombre_region", "nombre_comuna")
            .agg(F.count(F.lit(1)).alias("total_defunciones"),
                 mean_half_up(F.sum("edad_fallecimiento"), F.count(F.lit(1)), 4, 14).alias("edad_promedio"),
                 men.alias("hombres"), women.alias("mujeres"))
            .select("fecha_completa", F.col("anio").cast("int"), F.col("mes").cast("int"), "nombre_mes",
                    "nombre_region", "nombre_comuna", "total_defunciones", "edad_promedio",
                    "hombres", "mujeres"))


def age_group_analysis(wh) -> DataFrame:
    """Deaths and mean age per year, quarter, age group, sex and geographic zone."""
    df = star(wh, time=("trimestre",), location=("zona_geografica",), person=("grupo_etario", "sexo"))
    return (df.groupBy("anio", "trimestre", "grupo_etario", "sexo", "zona_geografica")
            .agg(F.count(F.lit(1)).alias("total_defunciones"),
                 mean_half_up(F.sum("edad_fallecimiento"), F.count(F.lit(1)), 4, 14).alias("edad_promedio")))


def deaths_by_region(wh) -> DataFrame:
    """Deaths per current region name, largest first."""
    df = star(wh, location=("nombre_region",))
    return (df.groupBy("nombre_region").agg(F.count(F.lit(1)).alias("defunciones"))
            .orderBy(F.desc("defunciones"), "nombre_region"))


def monthly_evolution(wh) -> DataFrame:
    """Deaths per year and month in time order; empty months are absent."""
    df = star(wh, time=("mes",))
    return df.groupBy("anio", "mes").agg(F.count(F.lit(1)).alias("casos")).orderBy("anio", "mes")


def monthly_location_summary(wh) -> DataFrame:
    """The monthly pre-aggregate at commune grain (``agg_mensual_region``)."""
    df = star(wh, time=("mes",), person=("sexo",))
    men, women = _sex_counts("int")
    return (df.groupBy("anio", "mes", "ubicacion_id")
            .agg(F.count(F.lit(1)).cast("int").alias("total_defunciones"),
                 mean_half_up(F.sum("edad_fallecimiento"), F.count(F.lit(1)), 2, 5).alias("promedio_edad"),
                 men.alias("defunciones_hombres"), women.alias("defunciones_mujeres"))
            .select(F.col("anio").cast("int"), F.col("mes").cast("int"), "ubicacion_id",
                    "total_defunciones", "promedio_edad", "defunciones_hombres", "defunciones_mujeres"))


def denormalized_deaths(wh) -> DataFrame:
    """Each fact widened with its date, commune, person, diagnosis and place attributes."""
    df = star(wh, time=("fecha_completa", "mes"),
              location=("codigo_comuna", "nombre_comuna", "nombre_region", "zona_geografica"),
              person=("sexo", "edad", "grupo_etario", "rango_edad"),
              diagnosis=("codigo_diag", "tipo_covid"),
              place=("tipo_lugar", "es_establecimiento_salud"))
    return df.select("defuncion_id", "fecha_completa", "anio", "mes", "codigo_comuna", "nombre_comuna",
                     "nombre_region", "zona_geografica", "sexo", "edad", "grupo_etario", "rango_edad",
                     "codigo_diag", "tipo_covid", "tipo_lugar", "es_establecimiento_salud")


def case_type_breakdown(wh) -> DataFrame:
    """Deaths per year and case type, with the type's share of the year."""
    df = star(wh, diagnosis=("tipo_covid",))
    counts = df.groupBy("anio", "tipo_covid").agg(F.count(F.lit(1)).alias("defunciones"))
    return counts.withColumn(
        "share", F.col("defunciones") / F.sum("defunciones").over(Window.partitionBy("anio")))


def year_share(wh) -> DataFrame:
    """Each year's share of all deaths, flagging the peak year or years."""
    counts = facts(wh).groupBy("anio").agg(F.count(F.lit(1)).alias("defunciones"))
    every = Window.partitionBy()
    return counts.select(
        "anio", "defunciones",
        (F.col("defunciones") / F.sum("defunciones").over(every)).alias("share"),
        (F.col("defunciones") == F.max("defunciones").over(every)).alias("es_pico"))


def mortality_pyramid(wh) -> DataFrame:
    """Deaths and share by age band and sex, all 39 cells, zero when empty."""
    cells = (wh.dim_persona.groupBy("rango_edad", "sexo")
             .agg(F.min(band_floor(F.col("edad"))).cast("int").alias("orden_banda")))
    counts = (star(wh, person=("rango_edad", "sexo"))
              .groupBy("rango_edad", "sexo").agg(F.count(F.lit(1)).alias("n")))
    joined = cells.join(counts, ["rango_edad", "sexo"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    total = F.sum(n).over(Window.partitionBy())
    return joined.select("rango_edad", "sexo", "orden_banda", n.alias("defunciones"),
                         F.when(total > 0, n / total).otherwise(F.lit(0.0)).alias("share"))
