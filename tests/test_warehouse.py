"""The warehouse: fact and rejects, stored loads, incremental batches and the audit."""

import os
import uuid

import pytest

from pyspark.sql import functions as F

from mortalis.operators.warehouse_audit import audit
from mortalis.plans.warehouse import warehouse
from mortalis.sources.tables import RegisterTables


def _fixed(df):
    return df.drop("fecha_carga")


def test_fact_plus_rejects_equals_candidates(spark, sf001):
    wh = warehouse(spark, sf001)
    n_fact, n_rej, n_cand = wh.fact.count(), wh.rejects.count(), wh.candidates.count()
    assert n_fact + n_rej == n_cand
    assert wh.fact.join(wh.rejects, wh.fact.defuncion_id == wh.rejects.record_id).count() == 0
    assert wh.fact.select("defuncion_id").distinct().count() == n_fact
    assert wh.fact.select("fecha_carga").distinct().count() == 1


def test_breakdowns_sum_to_fact(spark, sf001):
    from mortalis.operators import reports
    wh = warehouse(spark, sf001)
    n = wh.fact.count()
    daily = reports.daily_summary(wh).agg(F.sum("total_defunciones"), F.sum(F.col("hombres") + F.col("mujeres"))).first()
    assert daily[0] == n and daily[1] <= n
    assert reports.monthly_location_summary(wh).agg(F.sum("total_defunciones")).first()[0] == n


def test_result_does_not_depend_on_partitioning(spark, sf001):
    from mortalis.operators import reports
    wh = warehouse(spark, sf001)
    a = reports.age_group_analysis(wh)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = reports.age_group_analysis(warehouse(spark, sf001))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_stored_register_merge_laws(spark, sf001, scratch):
    from mortalis.operators.register import current_register
    from mortalis.sources.register_store import CurrentRegister
    records = RegisterTables(spark, sf001).death_records
    cut = F.lit("2015-01-01 00:00:00+00:00").cast("timestamp")
    early, late = records.where(F.col("recibido_en") < cut), records.where(F.col("recibido_en") >= cut)
    forward = CurrentRegister(spark, os.path.join(scratch, f"reg-{uuid.uuid4().hex[:8]}"), buckets=8)
    backward = CurrentRegister(spark, os.path.join(scratch, f"reg-{uuid.uuid4().hex[:8]}"), buckets=8)
    for d in (early, late, late):
        forward.merge(d)
    for d in (late, early):
        backward.merge(d)
    want = current_register(records)
    for reg in (forward, backward):
        got = reg.read()
        assert got.count() == records.select("record_id").distinct().count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_merging_leaves_stored_files_alone_and_adds_only_later_versions(spark, sf001, scratch):
    from mortalis.sources.register_store import CurrentRegister
    first = RegisterTables(spark, sf001).death_records.dropDuplicates(["record_id"]).limit(50).localCheckpoint()
    path = os.path.join(scratch, f"reg-{uuid.uuid4().hex[:8]}")
    register = CurrentRegister(spark, path, buckets=4)
    register.merge(first)
    files = set(spark.read.parquet(path).inputFiles())
    # Made up for the test: three records corrected a day later.
    later = first.orderBy("record_id").limit(3).withColumns(
        {"recibido_en": F.col("recibido_en") + F.expr("INTERVAL 1 DAY"), "edad_cant": F.lit("77")})
    register.merge(later)
    register.merge(first)
    assert files <= set(spark.read.parquet(path).inputFiles())
    assert spark.read.parquet(path).count() == 53
    got = register.read()
    assert got.count() == 50 and later.exceptAll(got).count() == 0
