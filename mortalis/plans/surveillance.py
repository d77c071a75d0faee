"""Surveillance queries answered from the register tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mortalis.operators import surveillance
from mortalis.plans.warehouse import warehouse
from mortalis.sources.storage import run_folder


def commune_cluster_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each commune's most unusual run of weeks, and whether it calls for an alert."""
    return surveillance.commune_cluster_alerts(warehouse(spark, base_dir))


def death_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly deaths per region in 2022 beside forecasts made four weeks before."""
    return surveillance.death_forecast(warehouse(spark, base_dir))


def risk_factor_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjusted death rate ratios by year, sex, age group and zone."""
    return surveillance.risk_factor_model(warehouse(spark, base_dir))


def authority_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All monthly reports to the health authorities, stored one folder per month."""
    return surveillance.publish_reports(warehouse(spark, base_dir), run_folder(spark, "informes"))
