"""Attaching indicator tables to warehouse summaries without changing row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mortalis.operators.reports import monthly_location_summary

SECOND_DOSE = 2


def vaccination_enrichment(wh, vaccinations: DataFrame, dose: int = SECOND_DOSE) -> DataFrame:
    """Monthly commune summary with persons vaccinated (dose ``dose``) up to each month's end.

    The running total is an as-of lookup: monthly vaccination sums and
    summary months are laid on one time axis per commune and a running sum
    is carried forward, so no month is paired with every earlier month.
    Exact repeats of a vaccination row count once.
    """
    summary = monthly_location_summary(wh)
    loc = F.broadcast(wh.dim_ubicacion.select("ubicacion_id", "codigo_comuna", "poblacion_estimada"))
    rows = summary.join(loc, "ubicacion_id").select(
        "codigo_comuna", "anio", "mes", "total_defunciones", "poblacion_estimada",
        F.make_date("anio", "mes", F.lit(1)).alias("_mes"))
    vac = (vaccinations.where(F.col("dosis") == dose).distinct()
           .groupBy("codigo_comuna", F.trunc("semana", "month").alias("_mes"))
           .agg(F.sum(F.coalesce("personas", F.lit(0))).alias("_v")))
    axis = (vac.select("codigo_comuna", "_mes", F.lit(0).alias("_row"), "_v",
                       *[F.lit(None).cast(t).alias(c) for c, t in
                         (("anio", "int"), ("mes", "int"), ("total_defunciones", "int"),
                          ("poblacion_estimada", "int"))])
            .unionByName(rows.withColumn("_row", F.lit(1)).withColumn("_v", F.lit(0).cast("bigint"))))
    w = (Window.partitionBy("codigo_comuna").orderBy("_mes", "_row")
         .rowsBetween(Window.unboundedPreceding, 0))
    carried = axis.withColumn("vacunados", F.sum("_v").over(w).cast("bigint")).where(F.col("_row") == 1)
    pop = F.col("poblacion_estimada")
    return carried.select("anio", "mes", "codigo_comuna", "total_defunciones", "vacunados",
                          F.when(pop > 0, F.col("vacunados") / pop).alias("cobertura"))
