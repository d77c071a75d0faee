"""Audit of a stored warehouse against its declared constraints.

Parquet tables accept nulls in required columns, repeated keys, dangling
references and over-long text, so each declared constraint is checked by
a job that counts offending rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortalis.functions.conform import PLACE_TYPES, SEX_LABELS

# Required (NOT NULL) columns of each table.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "dim_tiempo": ("fecha_id", "fecha_completa", "anio", "mes", "dia", "trimestre", "semestre"),
    "dim_ubicacion": ("ubicacion_id", "codigo_comuna", "nombre_comuna", "nombre_region", "zona_geografica"),
    "dim_persona": ("persona_id", "sexo", "edad", "rango_edad", "grupo_etario"),
    "dim_diagnostico": ("diagnostico_id", "codigo_diag", "tipo_covid"),
    "dim_lugar_defuncion": ("lugar_id", "tipo_lugar"),
    "fact_defunciones_covid": ("defuncion_id", "fecha_id", "ubicacion_id", "persona_id", "diagnostico_id",
                               "lugar_id", "edad_fallecimiento"),
    "agg_mensual_region": ("anio", "mes", "ubicacion_id", "total_defunciones"),
}

# Primary and unique keys.
UNIQUE: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("dim_tiempo", ("fecha_id",)),
    ("dim_ubicacion", ("ubicacion_id",)),
    ("dim_ubicacion", ("codigo_comuna",)),
    ("dim_persona", ("persona_id",)),
    ("dim_diagnostico", ("diagnostico_id",)),
    ("dim_diagnostico", ("codigo_diag", "tipo_covid")),
    ("dim_lugar_defuncion", ("lugar_id",)),
    ("fact_defunciones_covid", ("defuncion_id",)),
    ("agg_mensual_region", ("anio", "mes", "ubicacion_id")),
)

# Foreign keys: (table, column, referenced table).
FOREIGN: tuple[tuple[str, str, str], ...] = (
    ("fact_defunciones_covid", "fecha_id", "dim_tiempo"),
    ("fact_defunciones_covid", "ubicacion_id", "dim_ubicacion"),
    ("fact_defunciones_covid", "persona_id", "dim_persona"),
    ("fact_defunciones_covid", "diagnostico_id", "dim_diagnostico"),
    ("fact_defunciones_covid", "lugar_id", "dim_lugar_defuncion"),
    ("agg_mensual_region", "ubicacion_id", "dim_ubicacion"),
)

# Enumerations.
DOMAINS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("dim_ubicacion", "zona_geografica", ("Norte", "Centro", "Sur", "Austral")),
    ("dim_persona", "sexo", SEX_LABELS),
    ("dim_persona", "grupo_etario", ("Infantil", "Juvenil", "Adulto", "Adulto Mayor")),
    ("dim_diagnostico", "tipo_covid", ("Confirmado", "Sospechoso", "Relacionado")),
    ("dim_lugar_defuncion", "tipo_lugar", PLACE_TYPES),
)

# Text lengths in characters.
LENGTHS: tuple[tuple[str, str, int], ...] = (
    ("dim_tiempo", "nombre_mes", 20), ("dim_tiempo", "nombre_dia", 20),
    ("dim_ubicacion", "nombre_comuna", 100), ("dim_ubicacion", "nombre_region", 100),
    ("dim_persona", "rango_edad", 20), ("dim_persona", "decada_edad", 20),
    ("dim_diagnostico", "codigo_diag", 10), ("dim_diagnostico", "capitulo_diag", 10),
    ("dim_diagnostico", "glosa_capitulo", 255), ("dim_diagnostico", "codigo_grupo", 10),
    ("dim_diagnostico", "glosa_grupo", 255), ("dim_diagnostico", "codigo_categoria", 10),
    ("dim_diagnostico", "glosa_categoria", 255), ("dim_diagnostico", "codigo_subcategoria", 10),
    ("dim_diagnostico", "glosa_subcategoria", 500), ("fact_defunciones_covid", "fuente_datos", 50),
)

BLOCKING_RULES: tuple[str, ...] = ("not_null", "unique", "foreign_key")


def _row(table: str, rule: str, column: str, count: DataFrame) -> DataFrame:
    return count.select(F.lit(table).alias("tabla"), F.lit(rule).alias("regla"),
                        F.lit(column).alias("columna"), F.col("n").cast("bigint").alias("violaciones"))


def audit(store) -> DataFrame:
    """One row per violated check: table, rule, column(s) and offending rows."""
    parts: list[DataFrame] = []
    for table, cols in NOT_NULL.items():
        df = store.read(table)
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        for c in cols:
            parts.append(_row(table, "not_null", c, agg.select(F.col(c).alias("n"))))
    for table, key in UNIQUE:
        counts = store.read(table).groupBy(*key).agg(F.count(F.lit(1)).alias("c"))
        parts.append(_row(table, "unique", ",".join(key),
                          counts.agg(F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).alias("n"))))
    for table, col, ref in FOREIGN:
        child = store.read(table).where(F.col(col).isNotNull())
        keys = store.read(ref).select(F.col(col).alias("_k")).distinct()
        orphans = child.join(F.broadcast(keys), child[col] == keys["_k"], "left_anti")
        parts.append(_row(table, "foreign_key", col, orphans.agg(F.count(F.lit(1)).alias("n"))))
    for table, col, values in DOMAINS:
        df = store.read(table)
        parts.append(_row(table, "domain", col, df.agg(
            F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(*values)).alias("n"))))
    for table, col, limit in LENGTHS:
        df = store.read(table)
        parts.append(_row(table, "bounds", col, df.agg(F.count_if(F.char_length(F.col(col)) > limit).alias("n"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violaciones") > 0)
