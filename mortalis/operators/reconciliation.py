"""Comparison of a stored warehouse with what the register gives today."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortalis.operators.reports import monthly_location_summary
from mortalis.sources.warehouse_store import SCHEMAS, conform_to

KEYS = {"fact_defunciones_covid": ("defuncion_id",), "agg_mensual_region": ("anio", "mes", "codigo_comuna")}
LOAD_TIME = "fecha_carga"


def differences(expected: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``clave`` and ``diferencia`` of every key that is not stored exactly once with the
    expected values: ``repetida``, ``falta``, ``sobra`` or ``distinta``, the first that applies.

    Both tables go through one shuffle by key.  Nulls equal nulls, in keys as in values.
    """
    values = F.struct(*[c for c in expected.columns if c not in keys])
    side = lambda df, name: df.select(*keys, F.lit(name).alias("_lado"), values.alias("_v"))
    of = lambda name: F.col("_lado") == name
    found = (side(expected, "e").unionByName(side(stored, "s")).groupBy(*keys)
             .agg(F.count_if(of("s")).alias("s"), F.count_if(of("e")).alias("e"),
                  F.max(F.when(of("s"), F.col("_v"))).alias("vs"), F.max(F.when(of("e"), F.col("_v"))).alias("ve")))
    kind = (F.when(F.col("s") > 1, "repetida").when(F.col("s") == 0, "falta").when(F.col("e") == 0, "sobra")
            .when(~F.col("vs").eqNullSafe(F.col("ve")), "distinta"))
    return (found.select(F.concat_ws("-", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]).alias("clave"),
                         kind.alias("diferencia")).where("diferencia IS NOT NULL"))


def by_codes(df: DataFrame, wh, table: str) -> DataFrame:
    """A table's declared columns without the load time, and with commune and diagnosis codes in
    place of keys, which each warehouse numbers in its own way."""
    df = conform_to(df, SCHEMAS[table]).drop(LOAD_TIME)
    for key, code, dimension in (("ubicacion_id", "codigo_comuna", wh.dim_ubicacion),
                                 ("diagnostico_id", "codigo_diag", wh.dim_diagnostico)):
        if key in df.columns:
            df = df.join(dimension.select(key, code).dropDuplicates([key]), key, "left").drop(key)
    return df


def reconcile(wh, store) -> DataFrame:
    """Every entry of the stored fact table and monthly summary of ``store`` that is repeated,
    missing, surplus or different from the warehouse ``wh`` built from the register."""
    tables = {"fact_defunciones_covid": wh.fact, "agg_mensual_region": monthly_location_summary(wh)}
    found = [differences(by_codes(expected, wh, table), by_codes(store.read(table), store, table), KEYS[table])
             .select(F.lit(table).alias("tabla"), "clave", "diferencia") for table, expected in tables.items()]
    return found[0].unionByName(found[1])
