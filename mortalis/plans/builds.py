"""Queries returning the warehouse tables as built from the register tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mortalis.operators import dimensions as dims
from mortalis.plans.warehouse import warehouse
from mortalis.sources.tables import read_table


def dim_time_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar 2019-2022 with date parts, names, Sunday-first week and holiday flag."""
    return dims.dim_time(spark, holidays=read_table(spark, base_dir, "holidays"))


def dim_person_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person grid: ages 0-110 for each sex label, with band, group and decade."""
    return dims.dim_person(spark)


def dim_location_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commune dimension with 2022 population and density."""
    return warehouse(spark, base_dir).dim_ubicacion


def dim_diagnosis_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Diagnosis dimension over the cohort's main-cause codes."""
    return warehouse(spark, base_dir).dim_diagnostico


def dim_place_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four place-of-death types."""
    return warehouse(spark, base_dir).dim_lugar_defuncion


def fact_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """One fact per conforming COVID-19 death record."""
    return warehouse(spark, base_dir).fact


def fact_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort records the fact load refuses, with the first failing check."""
    return warehouse(spark, base_dir).rejects
