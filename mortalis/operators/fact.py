"""The fact load: conformed COVID-19 deaths with keys to the five dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortalis.functions import calendar as cal
from mortalis.functions import conform, people
from mortalis.operators.lookup import bounded

PANDEMIC_ONSET = "2020-03-01"
SOURCE_NAME = "DEIS"

# Reject reasons, in the order they are checked.
REJECT_REASONS: tuple[str, ...] = ("fecha", "comuna", "edad", "diagnostico")

FACT_COLUMNS: tuple[str, ...] = (
    "defuncion_id", "fecha_id", "ubicacion_id", "persona_id", "diagnostico_id", "lugar_id",
    "cantidad_defunciones", "edad_fallecimiento", "dias_desde_inicio_pandemia", "fecha_carga",
    "fuente_datos", "anio",
)


@dataclass(frozen=True)
class FactLoad:
    fact: DataFrame
    rejects: DataFrame
    # The same rows without the diagnosis key: reports that never read it avoid
    # building the diagnosis dimension (a second pass over the candidates).
    fact_core: DataFrame


def reject_reason(start: str, end: str) -> Column:
    """First failing check of a candidate joined to its commune key, or null."""
    fecha = F.col("fecha")
    edad = F.col("edad")
    return (F.when(fecha.isNull() | ~fecha.between(F.lit(start).cast("date"), F.lit(end).cast("date")),
                   F.lit("fecha"))
            .when(F.col("ubicacion_id").isNull(), F.lit("comuna"))
            .when(edad.isNull() | ~edad.between(0, people.MAX_AGE), F.lit("edad"))
            .when(F.col("codigo_diag").isNull(), F.lit("diagnostico")))


def build_fact(candidates: DataFrame, dim_location: DataFrame, dim_diagnosis: DataFrame,
               start: str, end: str, onset: str = PANDEMIC_ONSET,
               loaded_at: Column | None = None, communes: DataFrame | None = None) -> FactLoad:
    """Splits typed candidates into facts and rejects; nothing is dropped silently.

    ``candidates`` are typed register lines (one per record).  Commune and
    diagnosis keys are looked up in their dimensions; person and place keys
    are computed, not joined.  The commune dimension is broadcast once the
    commune lookup it comes from has been size-checked.  The diagnosis
    dimension is a distinct over the candidates, so it is left to adaptive
    execution, which broadcasts it when its measured size is small.
    """
    loc_keys = dim_location.select("codigo_comuna", "ubicacion_id")
    loc = bounded(loc_keys, basis=communes) if communes is not None else loc_keys
    diag = dim_diagnosis.select("codigo_diag", "diagnostico_id")
    checked = (candidates.join(loc, "codigo_comuna", "left")
               .withColumn("motivo", reject_reason(start, end)))
    rejects = checked.where(F.col("motivo").isNotNull()).select("record_id", "motivo")
    accepted = checked.where(F.col("motivo").isNull())
    loaded = loaded_at if loaded_at is not None else F.current_timestamp()

    def columns(with_diagnosis: bool) -> list[Column]:
        cols = [
            F.col("record_id").alias("defuncion_id"),
            cal.date_key(F.col("fecha")).alias("fecha_id"),
            F.col("ubicacion_id").cast("int"),
            (F.col("edad") * 3 + conform.sex_position(F.col("sexo"))).cast("int").alias("persona_id"),
            conform.place_position(F.col("tipo_lugar")).cast("int").alias("lugar_id"),
            F.lit(1).alias("cantidad_defunciones"),
            F.col("edad").cast("int").alias("edad_fallecimiento"),
            cal.days_since(F.col("fecha"), onset).cast("int").alias("dias_desde_inicio_pandemia"),
            loaded.cast("timestamp").alias("fecha_carga"),
            F.lit(SOURCE_NAME).alias("fuente_datos"),
            F.year("fecha").cast("int").alias("anio"),
        ]
        if with_diagnosis:
            cols.insert(4, F.col("diagnostico_id").cast("int"))
        return cols

    fact = accepted.join(diag, "codigo_diag", "left").select(*columns(True))
    core = accepted.select(*columns(False))
    return FactLoad(fact, rejects, core)
