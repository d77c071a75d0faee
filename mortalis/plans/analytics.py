"""Analytical queries answered from the register tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mortalis.operators import analytics as an
from mortalis.plans.warehouse import warehouse
from mortalis.sources.tables import read_table


def wave_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deaths, mean age and peak day within each epidemic wave."""
    return an.wave_comparison(warehouse(spark, base_dir), read_table(spark, base_dir, "waves"))


def seasonality_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each calendar month's mean deaths relative to the all-month mean."""
    return an.seasonality_index(warehouse(spark, base_dir))


def mortality_rates_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly deaths per 100,000 inhabitants by region."""
    return an.mortality_rates_region(warehouse(spark, base_dir))


def mortality_rates_commune(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly deaths per 100,000 inhabitants by commune."""
    return an.mortality_rates_commune(warehouse(spark, base_dir))


def commune_heat_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commune-by-month death counts."""
    return an.commune_heat_table(warehouse(spark, base_dir))


def density_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density against death rate across communes; urban against rural rates."""
    return an.density_correlation(warehouse(spark, base_dir))


def sex_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Male-to-female ratio and mean-age gap per age group."""
    return an.sex_differences(warehouse(spark, base_dir))


def place_of_death_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each place type per year and region."""
    return an.place_of_death_share(warehouse(spark, base_dir))


def hospital_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly in-facility deaths per hospital bed by region."""
    return an.hospital_load(warehouse(spark, base_dir))


def olap_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts for every combination of year, zone and sex with all subtotals."""
    return an.olap_cube(warehouse(spark, base_dir))


def approx_age_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of age per year."""
    return an.approx_age_quantiles(warehouse(spark, base_dir))


def approx_distinct_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct main-cause codes per region."""
    return an.approx_distinct_causes(warehouse(spark, base_dir))


def heavy_hitter_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main-cause codes holding at least 1% of records."""
    return an.heavy_hitter_causes(warehouse(spark, base_dir))


def stratified_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded 1% sample of current records stratified by year of death."""
    return an.stratified_sample(warehouse(spark, base_dir))


def region_rank_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regions ranked by death rate within each year."""
    return an.region_rank_by_year(warehouse(spark, base_dir))


def age_quantiles_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles of age at death per year."""
    return an.age_quantiles_by_year(warehouse(spark, base_dir))


def weekend_holiday_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily deaths on working days, weekends and holidays."""
    return an.weekend_holiday_effect(warehouse(spark, base_dir))


def secondary_cause_deaths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deaths where COVID-19 appears only as a secondary cause."""
    return an.secondary_cause_deaths(warehouse(spark, base_dir))


def cause_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main and secondary cause code pairs among cohort deaths."""
    return an.cause_pair_counts(warehouse(spark, base_dir))


def commune_rate_smoothing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commune rates shrunk toward their region's rate (empirical Bayes)."""
    return an.commune_rate_smoothing(warehouse(spark, base_dir))


def time_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts along year, quarter and month with subtotals."""
    return an.time_rollup(warehouse(spark, base_dir))


def trend_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region-days above the 28-day mean by more than three deviations."""
    return an.trend_alerts(warehouse(spark, base_dir))


def vaccination_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly commune summary with cumulative second-dose coverage."""
    from mortalis.operators.enrichment import vaccination_enrichment as enrich
    return enrich(warehouse(spark, base_dir), read_table(spark, base_dir, "vaccinations"))


def trend_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six-month linear projection of monthly deaths per region."""
    return an.trend_projection(warehouse(spark, base_dir))


def age_standardized_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crude and age-standardised rates per region and year."""
    return an.age_standardized_rates(warehouse(spark, base_dir))


def excess_mortality(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-cause monthly deaths against the 2015-2019 mean."""
    return an.excess_mortality(warehouse(spark, base_dir))


def covid_share_of_all_deaths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly share of all deaths in the COVID-19 cohort."""
    return an.covid_share_of_all_deaths(warehouse(spark, base_dir))


def epidemic_curve_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly deaths by Sunday-first week, zero-filled."""
    return an.epidemic_curve_weekly(warehouse(spark, base_dir))


def rolling_seven_day_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily deaths per region with the trailing seven-day mean."""
    return an.rolling_seven_day_average(warehouse(spark, base_dir))


def cumulative_deaths_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly and running deaths per region."""
    return an.cumulative_deaths_by_region(warehouse(spark, base_dir))


def wave_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Epidemic waves detected from the daily death series."""
    return an.wave_detection(warehouse(spark, base_dir))


def delay_nowcast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nowcast of recent daily deaths corrected for late registration."""
    return an.delay_nowcast(read_table(spark, base_dir, "death_records"))


def age_sex_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly COVID-19 death rates per 100,000 by sex and age group."""
    return an.age_sex_rates(warehouse(spark, base_dir))


def excess_mortality_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-cause monthly deaths per region against the region's 2015-2019 mean."""
    return an.excess_mortality_by_region(warehouse(spark, base_dir))
