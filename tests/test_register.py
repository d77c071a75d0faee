"""What the register's merges shuffle: whole lines only where whole lines are asked for."""

import datetime as dt
import re

import pytest

from mortalis.operators.register import current_cohort, current_register, extract_cohort
from mortalis.plans import analytics, audits, builds, reports
from mortalis.sources.tables import REGISTER_SCHEMA

CAUSE_TEXT = "glosa_subcategoria_diag1"


def shuffled(df, capsys) -> list[str]:
    """The columns that go into each exchange of the plan."""
    capsys.readouterr()
    df.explain("formatted")
    nodes = re.split(r"\n\n+", capsys.readouterr().out)
    return [n for n in nodes if re.match(r"\(\d+\) Exchange", n.strip())]


@pytest.mark.parametrize("query", [
    builds.fact_build, builds.dim_diagnosis_build, reports.denormalized_deaths, reports.case_type_breakdown,
    reports.age_group_analysis, analytics.age_quantiles_by_year, analytics.age_sex_rates,
    analytics.age_standardized_rates, analytics.approx_age_quantiles, analytics.covid_share_of_all_deaths])
def test_cause_texts_are_searched_before_the_shuffle(spark, sf001, capsys, query):
    exchanges = shuffled(query(spark, sf001), capsys)
    assert exchanges and not any(CAUSE_TEXT in e for e in exchanges)


def test_revision_audit_shuffles_each_line_once(spark, sf001, capsys):
    exchanges = shuffled(audits.revision_audit(spark, sf001), capsys)
    assert sum(CAUSE_TEXT in e for e in exchanges) == 1
    assert not any("min(" in e and CAUSE_TEXT in e for e in exchanges)


def test_a_later_line_outside_the_cohort_removes_the_record(spark):
    def line(record, batch, year, cause):  # made up for the test
        row = dict.fromkeys(REGISTER_SCHEMA.fieldNames())
        return row | {"record_id": record, "lote": batch, "linea": record, "recibido_en": dt.datetime(year, 1, 1),
                      "diag1": cause}
    records = spark.createDataFrame([
        line(1, "a", 2021, "U07.1"), line(1, "b", 2022, "I219"), line(2, "a", 2021, "I219"), line(2, "b", 2022, "U07.2"),
        line(3, "a", 2021, "U07.1"), line(3, "a", 2021, "U07.1"), line(4, "a", 2021, None)], REGISTER_SCHEMA)
    found = current_cohort(records)
    assert sorted((r.record_id, r.lote) for r in found.collect()) == [(2, "b"), (3, "a")]
    assert sorted(found.collect()) == sorted(extract_cohort(current_register(records)).collect())
    ids = spark.createDataFrame([(1,), (3,)], "record_id long")
    assert [r.record_id for r in current_cohort(records, ids=ids).collect()] == [3]
