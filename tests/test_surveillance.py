"""Forecasts, risk factors and authority reports against slower or separate versions."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mortalis.operators import surveillance as sv
from mortalis.operators.reconciliation import differences
from mortalis.plans.warehouse import Warehouse
from mortalis.sources.tables import RegisterTables


class Until:
    """The register's tables with only the lines received before a moment."""

    def __init__(self, tables, moment):
        self.tables, self.moment = tables, moment

    def __getattr__(self, name):
        table = getattr(self.tables, name)
        return table.where(F.col("recibido_en") < F.lit(self.moment)) if name == "death_records" else table


@pytest.fixture(scope="module")
def tables(spark, sf01):
    return RegisterTables(spark, sf01)


def as_known(spark, tables, moment):
    return Warehouse(spark, Until(tables, moment))


def test_reports_show_what_was_known(spark, tables, tmp_path):
    """Each report equals the facts of a warehouse built from the lines of its time, and later
    deliveries leave published reports alone."""
    path = f"{tmp_path}/reports"
    early = {tuple(r) for r in sv.publish_reports(as_known(spark, tables, "2021-07-01 00:00:00"), path).collect()}
    rows = [tuple(r) for r in sv.publish_reports(Warehouse(spark, tables), path).collect()]
    assert early < set(rows) and len({r[:3] for r in rows}) == len(rows)
    assert set(rows) == {tuple(r) for r in sv.authority_report(Warehouse(spark, tables)).collect()}
    before = {}
    for year, month in [(2021, 1), (2021, 2), (2022, 3), max(r[:2] for r in rows)]:
        end = f"{year + month // 12}-{month % 12 + 1:02d}-01 00:00:00"
        known = sv.fact_places(as_known(spark, tables, end)).groupBy("codigo_region").agg(
            F.count("*").alias("all"), F.count_if((F.col("anio") == year) & (F.col("mes") == month)).alias("own")).collect()
        want = {r.codigo_region: (r.own, r["all"]) for r in known}
        got = {r[2]: r for r in rows if r[:2] == (year, month)}
        assert {k: (r[3], r[4]) for k, r in got.items() if r[4]} == {k: v for k, v in want.items() if v[1]}
        if (year, month) == (2021, 2):
            assert all(r[5] == r[4] - r[3] - before[k][4] for k, r in got.items())
        before = got


def test_forecasts_beat_the_naive_one_and_ignore_the_future(spark, tables):
    n = sv.region_weeks(Warehouse(spark, tables)).toPandas().pivot(index="codigo_region", columns="semana", values="n")
    first, counts = list(n.columns).index(dt.date(2022, 1, 2)), n.to_numpy(float)
    made, later = sv.forecasts(counts, first), counts.copy()
    rmse = lambda x: np.sqrt(((x - counts[:, first:]) ** 2).mean())
    assert made.shape == (16, 52) and made.min() >= 0
    assert rmse(made) <= rmse(counts[:, first - 4:-4])
    later[:, first + 10:] = 1000
    changed = sv.forecasts(later, first)
    assert (changed[:, :14] == made[:, :14]).all() and (changed[:, 14:] != made[:, 14:]).any()


def cells(deaths):
    index = pd.MultiIndex.from_product(sv.LEVELS.values(), names=sv.LEVELS)
    made = pd.DataFrame(index=index).reset_index()
    made["poblacion"] = 50_000 + 1000 * np.arange(len(made)) % 7919
    made["defunciones"] = deaths(made).astype(int)
    return made


def test_rate_ratios_have_maximum_likelihood():
    draw = np.random.default_rng(4)
    true = {"2021": 2.0, "Hombre": 1.5, "Adulto Mayor": 8.0, "Infantil": 0.2, "Norte": 1.3}
    rate = lambda c: np.prod([c[f].map(true).fillna(1) for f in sv.LEVELS], 0)
    made = cells(lambda c: draw.poisson(c["poblacion"] * 0.004 * rate(c)))
    found = sv.rate_ratios(made).set_index("nivel")
    for level, ratio in true.items():
        assert abs(np.log(found.razon[level] / ratio)) < 4 * found.error_estandar[level]
    # at the maximum, every level's expected deaths equal its observed ones
    fitted = made["poblacion"] * np.prod([made[f].map(found.razon) for f in sv.LEVELS], 0)
    fitted *= made["defunciones"].sum() / fitted.sum()
    for f in sv.LEVELS:
        assert np.allclose(fitted.groupby(made[f]).sum(), made["defunciones"].groupby(made[f]).sum())


def test_levels_without_deaths_have_no_ratio():
    found = sv.rate_ratios(cells(lambda c: 5.0 * ((c["sexo"] == "Hombre") & (c["anio"] != "2022")))).set_index("nivel")
    assert found.razon[["Hombre", "Mujer", "2022"]].isna().all() and found.razon["2020"] == 1 and found.razon["2021"] > 0
    assert sv.rate_ratios(cells(lambda c: 0.0 * c["poblacion"])).razon.isna().all()


def test_differences_respect_nulls_and_repeats(spark):
    table = lambda rows: spark.createDataFrame(rows, "k int, v string, w int")
    found = differences(table([(1, "a", 1), (2, None, 1), (3, "a", 1), (4, "a", None), (None, "n", 1)]),
                        table([(1, "a", 1), (1, "a", 1), (2, None, 1), (4, "a", 2), (5, "a", 1), (5, "b", 1), (6, "a", 1)]), ["k"])
    assert {(r.clave, r.diferencia) for r in found.collect()} == {
        ("1", "repetida"), ("3", "falta"), ("4", "distinta"), ("5", "repetida"), ("6", "sobra"), ("", "falta")}
