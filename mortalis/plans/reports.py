"""Star-schema reports answered from the register tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mortalis.operators import reports
from mortalis.plans.warehouse import warehouse


def daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily report view: deaths, mean age, men and women per date, region and commune."""
    return reports.daily_summary(warehouse(spark, base_dir))


def age_group_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age-group view: deaths and mean age per year, quarter, group, sex and zone."""
    return reports.age_group_analysis(warehouse(spark, base_dir))


def deaths_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deaths per region, largest first."""
    return reports.deaths_by_region(warehouse(spark, base_dir))


def monthly_evolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deaths per year and month in time order."""
    return reports.monthly_evolution(warehouse(spark, base_dir))


def monthly_location_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly pre-aggregate per year, month and commune."""
    return reports.monthly_location_summary(warehouse(spark, base_dir))


def denormalized_deaths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each fact with its date, commune, person, diagnosis and place attributes."""
    return reports.denormalized_deaths(warehouse(spark, base_dir))


def case_type_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deaths per year by case type with shares."""
    return reports.case_type_breakdown(warehouse(spark, base_dir))


def year_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each year's share of all deaths with the peak year flagged."""
    return reports.year_share(warehouse(spark, base_dir))


def mortality_pyramid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deaths and share by age band and sex."""
    return reports.mortality_pyramid(warehouse(spark, base_dir))
