"""Jobs that store the warehouse: full load, bootstrap and audit.

Outputs go to a fresh folder below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortalis.operators.warehouse_audit import BLOCKING_RULES, audit
from mortalis.sources import warehouse_store as ws
from mortalis.sources.storage import run_folder
from mortalis.sources.tables import RegisterTables


def warehouse_full_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads the whole register into a new stored warehouse and returns its fact table."""
    store = ws.full_load(spark, run_folder(spark, "almacen"), RegisterTables(spark, base_dir))
    return store.fact


def bootstrap_report(store: ws.WarehouseStore) -> DataFrame:
    """Row count of every stored table and registered view."""
    spark = store.spark
    rows = [(t, "tabla", store.read(t).count()) for t in ws.WAREHOUSE_TABLES]
    rows += [(v, "vista", spark.table(v).count()) for v in ws.VIEWS]
    return spark.createDataFrame(rows, "nombre string, tipo string, filas bigint")


def warehouse_bootstrap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creates the warehouse tables and views and loads calendar and persons, twice,
    to show the bootstrap is repeatable; returns each table's and view's rows."""
    root = run_folder(spark, "almacen")
    holidays = RegisterTables(spark, base_dir).holidays
    ws.bootstrap(spark, root, holidays)
    return bootstrap_report(ws.bootstrap(spark, root, holidays))


def audit_and_record(store: ws.WarehouseStore, load_id: str) -> DataFrame:
    """Audits a stored warehouse, stores the result stamped with the audit time and
    records the load as failed when a blocking rule has violations."""
    spark = store.spark
    result = audit(store).withColumn("auditado_en", F.current_timestamp()).withColumn("carga", F.lit(load_id))
    result.write.mode("append").parquet(store.path("auditorias"))
    stored = spark.read.parquet(store.path("auditorias")).where(F.col("carga") == load_id)
    failed = stored.where(F.col("regla").isin(*BLOCKING_RULES)).limit(1).count() > 0
    status = spark.createDataFrame([(load_id, "fallida" if failed else "correcta")], "carga string, estado string")
    status.withColumn("registrado_en", F.current_timestamp()).write.mode("append").parquet(
        store.path("estado_cargas"))
    return stored.select("tabla", "regla", "columna", "violaciones")
