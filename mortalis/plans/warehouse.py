"""The star schema built from a folder of register tables.

``Warehouse`` holds the lazily built dimensions, fact and rejects as
DataFrames; nothing runs until a query asks for a result.  The same
attribute names are offered by ``mortalis.sources.warehouse_store`` for a
stored warehouse, so every report works on either.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mortalis.operators import dimensions as dims
from mortalis.operators.fact import PANDEMIC_ONSET, FactLoad, build_fact
from mortalis.operators.register import current_cohort, current_register, type_register
from mortalis.sources.tables import RegisterTables


class Warehouse:
    """Dimensions, fact and rejects derived from register tables."""

    def __init__(self, spark: SparkSession, tables, start: str = dims.CALENDAR_START,
                 end: str = dims.CALENDAR_END, onset: str = PANDEMIC_ONSET,
                 loaded_at: Column | None = None, existing=None):
        self.spark = spark
        self.tables = tables
        self.start = start
        self.end = end
        self.onset = onset
        self.loaded_at = loaded_at
        self.existing = existing

    @classmethod
    def from_folder(cls, spark: SparkSession, base_dir: str, **kw) -> "Warehouse":
        return cls(spark, RegisterTables(spark, base_dir), **kw)

    # register stages
    @cached_property
    def current(self) -> DataFrame:
        """Current version of every record."""
        return current_register(self.tables.death_records)

    @cached_property
    def typed_current(self) -> DataFrame:
        return type_register(self.current, self.tables.place_labels)

    @cached_property
    def cohort(self) -> DataFrame:
        """Current versions in the cohort."""
        return current_cohort(self.tables.death_records)

    @cached_property
    def candidates(self) -> DataFrame:
        """Current versions in the cohort, typed."""
        return type_register(self.cohort, self.tables.place_labels)

    # dimensions
    @cached_property
    def dim_tiempo(self) -> DataFrame:
        return dims.dim_time(self.spark, self.start, self.end, self.tables.holidays)

    @cached_property
    def dim_persona(self) -> DataFrame:
        return dims.dim_person(self.spark)

    @cached_property
    def dim_ubicacion(self) -> DataFrame:
        prior = getattr(self.existing, "dim_ubicacion", None)
        return dims.dim_location(self.tables.communes, self.tables.population_estimates, existing=prior)

    @cached_property
    def dim_diagnostico(self) -> DataFrame:
        prior = getattr(self.existing, "dim_diagnostico", None)
        return dims.dim_diagnosis(self.candidates, self.tables.icd_codes, existing=prior)

    @cached_property
    def dim_lugar_defuncion(self) -> DataFrame:
        return dims.dim_place(self.spark)

    # fact
    @cached_property
    def load(self) -> FactLoad:
        return build_fact(self.candidates, self.dim_ubicacion, self.dim_diagnostico,
                          self.start, self.end, self.onset, self.loaded_at,
                          communes=self.communes)

    @property
    def fact(self) -> DataFrame:
        return self.load.fact

    @property
    def fact_core(self) -> DataFrame:
        """Facts without the diagnosis key (no diagnosis dimension needed)."""
        return self.load.fact_core

    @property
    def rejects(self) -> DataFrame:
        return self.load.rejects

    @cached_property
    def communes(self) -> DataFrame:
        return self.tables.communes

    @cached_property
    def population(self) -> DataFrame:
        return self.tables.population_estimates


def warehouse(spark: SparkSession, base_dir: str) -> Warehouse:
    return Warehouse.from_folder(spark, base_dir)


def with_dates(fact: DataFrame, dim_time: DataFrame, cols=("fecha_completa", "anio", "mes")) -> DataFrame:
    """Fact joined to its calendar rows (the calendar has a fixed, small size)."""
    t = F.broadcast(dim_time.select("fecha_id", *[c for c in cols if c != "anio"]))
    return fact.join(t, "fecha_id", "inner")
