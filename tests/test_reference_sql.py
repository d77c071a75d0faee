"""Every query with reference SQL returns the same rows as DuckDB on the same tables."""

import pytest

from mortalis.sql import available, reference_sql
from tests.compare import diff_rows, duck_connection
from tests.queries import query

NAMES = available()


def _check(spark, base, name):
    df = query(name)(spark, base)
    con = duck_connection(base)
    cur = con.execute(reference_sql(name))
    duck_rows = cur.fetchall()
    assert df.columns == [d[0] for d in cur.description]
    problems = diff_rows(df.collect(), duck_rows, df.columns)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_small(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, odd, name):
    _check(spark, odd, name)


def test_ordered_reports_keep_their_order(spark, sf001):
    rows = query("deaths_by_region")(spark, sf001).collect()
    keys = [(-r.defunciones, r.nombre_region) for r in rows]
    assert keys == sorted(keys)
    months = [(r.anio, r.mes) for r in query("monthly_evolution")(spark, sf001).collect()]
    assert months == sorted(months)
    top = query("top_causes")(spark, sf001).collect()
    assert [r.posicion for r in top] == list(range(1, len(top) + 1))
    years = [r.anio for r in query("cohort_by_year")(spark, sf001).collect()]
    assert years == sorted(years)
