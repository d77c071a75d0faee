"""Reading the register and its lookup tables from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Tables of the register and the lookups its warehouse needs.
REGISTER_TABLES: tuple[str, ...] = (
    "death_records", "communes", "population_estimates", "vaccinations",
    "icd_codes", "place_labels", "holidays", "waves",
)

# Source fields of a register line, in file order.
REGISTER_COLUMNS: tuple[str, ...] = (
    "record_id", "lote", "linea", "recibido_en", "anio", "fecha_def", "sexo_nombre",
    "edad_tipo", "edad_cant", "cod_comuna", "comuna", "nombre_region", "diag1",
    "capitulo_diag1", "glosa_capitulo_diag1", "glosa_grupo_diag1", "glosa_categoria_diag1",
    "glosa_subcategoria_diag1", "diag2", "capitulo_diag2", "glosa_categoria_diag2",
    "glosa_subcategoria_diag2", "lugar_defuncion",
)

# The 19 text fields of a register line (everything after the delivery columns).
REGISTER_TEXT_COLUMNS: tuple[str, ...] = REGISTER_COLUMNS[4:]

REGISTER_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType()), T.StructField("lote", T.StringType()),
     T.StructField("linea", T.LongType()), T.StructField("recibido_en", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in REGISTER_TEXT_COLUMNS])


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``base_dir`` by name."""
    return spark.read.parquet(table_path(base_dir, name))


class RegisterTables:
    """Lazy accessors for the register tables of one folder.

    Each table is opened once per instance (file listing and schema), so a
    query that joins the same lookup in several places plans one scan source.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._opened: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in REGISTER_TABLES:
            if name not in self._opened:
                self._opened[name] = read_table(self.spark, self.base_dir, name)
            return self._opened[name]
        raise AttributeError(name)
