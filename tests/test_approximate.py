"""Queries without a fixed result, checked against exact or brute-force versions."""

import math

import numpy as np
from pyspark.sql import functions as F

from mortalis.operators import analytics as an
from mortalis.plans.warehouse import warehouse


def test_approx_quantiles_within_rank_error(spark, sf01):
    wh = warehouse(spark, sf01)
    approx = {r.anio: r for r in an.approx_age_quantiles(wh).collect()}
    ages = {}
    for r in wh.fact.select("anio", "edad_fallecimiento").collect():
        ages.setdefault(r.anio, []).append(r.edad_fallecimiento)
    for year, values in ages.items():
        n = len(values)
        for q, got in ((0.5, approx[year].mediana_aprox), (0.9, approx[year].p90_aprox)):
            below = sum(v <= got for v in values)
            above = sum(v >= got for v in values)
            assert below >= (q - 0.01) * n and above >= (1 - q - 0.01) * n


def test_approx_distinct_within_five_percent(spark, sf01):
    wh = warehouse(spark, sf01)
    from mortalis.operators.lookup import bounded
    exact = (an.coded_records(wh).join(bounded(wh.communes.select("codigo_comuna", "codigo_region")), "codigo_comuna")
             .groupBy("codigo_region").agg(F.countDistinct("codigo_diag").alias("e")))
    got = an.approx_distinct_causes(wh).join(exact, "codigo_region").collect()
    assert got and all(abs(r.causas_aprox - r.e) <= 0.05 * r.e for r in got)


def test_heavy_hitters_thresholds(spark, sf01):
    wh = warehouse(spark, sf01)
    counts = {r.codigo_diag: r["count"] for r in an.coded_records(wh).groupBy("codigo_diag").count().collect()}
    n = sum(counts.values())
    got = {r.codigo_diag: r.registros_aprox for r in an.heavy_hitter_causes(wh).collect()}
    assert all(c in got for c, k in counts.items() if k >= 0.01 * n)
    assert all(counts[c] >= 0.005 * n for c in got)
    assert all(abs(v - counts[c]) <= 0.0025 * n for c, v in got.items())


def test_stratified_sample_rates_and_seed(spark, sf01):
    wh = warehouse(spark, sf01)
    a = an.stratified_sample(wh, seed=7)
    assert a.exceptAll(an.stratified_sample(wh, seed=7)).count() == 0
    strata = {r.estrato: r["count"] for r in wh.typed_current.groupBy(F.year("fecha").alias("estrato")).count().collect()}
    kept = {r.estrato: r["count"] for r in a.groupBy("estrato").count().collect()}
    for s, n in strata.items():
        k = kept.get(s, 0)
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * 0.99 * n) + 1
    assert a.select("record_id").distinct().count() == a.count()


def test_trend_projection_matches_least_squares(spark, sf001):
    wh = warehouse(spark, sf001)
    series = an.region_monthly_series(wh).collect()
    proj = {(r.codigo_region, r.mes): r for r in an.trend_projection(wh).collect()}
    by_region = {}
    for r in series:
        by_region.setdefault(r.codigo_region, []).append(((r.anio - 2019) * 12 + r.mes - 1, r.defunciones))
    for region, pts in by_region.items():
        xs, ys = zip(*sorted(pts))
        slope, intercept = np.polyfit(xs, ys, 1)
        got = proj[(region, 1)]
        assert math.isclose(got.pendiente, slope, abs_tol=1e-9)
        assert math.isclose(got.proyeccion, max(0.0, intercept + slope * 48), abs_tol=1e-9)
    assert len(proj) == 6 * len(by_region)


def test_smoothing_lies_between_commune_and_region(spark, sf01):
    rows = an.commune_rate_smoothing(warehouse(spark, sf01)).collect()
    assert rows
    for r in rows:
        lo, hi = sorted((r.tasa_cruda, r.tasa_region))
        assert lo - 1e-9 <= r.tasa_suavizada <= hi + 1e-9 and 0.0 <= r.peso <= 1.0
    assert any(abs(r.tasa_cruda - r.tasa_region) > 1e-9 for r in rows)
    # Within a region and year, a larger population never gets a smaller weight.
    groups = {}
    for r in rows:
        groups.setdefault((r.codigo_region, r.anio), []).append((r.poblacion, r.peso))
    for cells in groups.values():
        weights = [w for _, w in sorted(cells)]
        assert all(a <= b + 1e-12 for a, b in zip(weights, weights[1:]))


def test_waves_cover_their_peaks(spark, sf01):
    wh = warehouse(spark, sf01)
    waves = an.wave_detection(wh).collect()
    assert waves
    for w in waves:
        assert w.inicio <= w.pico <= w.fin and (w.fin - w.inicio).days + 1 == w.dias >= 14
    total = wh.fact.where(F.col("anio") >= 2019).count()
    assert sum(w.defunciones for w in waves) <= total


def test_nowcast_is_no_worse_than_raw_counts_on_held_out_days(spark, sf01):
    from mortalis.sources.tables import read_table
    rows = an.delay_nowcast(read_table(spark, sf01, "death_records"), as_of="2021-06-30",
                            horizon_days=60).collect()
    assert len(rows) == 60
    raw = sum(abs(r.definitivas - r.reportadas) for r in rows)
    est = sum(abs(r.definitivas - (r.estimadas if r.estimadas is not None else r.reportadas)) for r in rows)
    assert est <= raw
    assert all(r.reportadas <= r.definitivas for r in rows)


def test_nowcast_counts_deliveries_however_late(spark):
    # Made-up records: every death is registered at once or, one in four, 700 days later.
    from datetime import date, datetime, timedelta
    end, rows = date(2022, 12, 31), []
    for age in range(1500):
        for i in range(4):
            death = end - timedelta(days=age)
            arrival = death + timedelta(days=700 if i == 0 else 0)
            rows.append((4 * age + i, "DEF-1", i, datetime(arrival.year, arrival.month, arrival.day, 12), str(death)))
    records = spark.createDataFrame(rows, "record_id long, lote string, linea long, recibido_en timestamp, "
                                          "fecha_def string")
    for row in an.delay_nowcast(records, horizon_days=30).collect():
        assert row.reportadas == 3 and row.definitivas == 4
        assert abs(row.prob_reportado - 0.75) < 1e-9 and abs(row.estimadas - 4) < 1e-9


def test_row_hash_tells_which_column_is_null(spark):
    from mortalis.operators.profiles import row_hash
    df = spark.createDataFrame([("x", None), (None, "x")], "a string, b string")
    assert df.select(row_hash(df)).distinct().count() == 2
