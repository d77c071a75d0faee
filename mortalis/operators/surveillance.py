"""Surveillance of COVID-19 deaths: clusters, forecasts, risk factors and the reports
sent to the health authorities.

Facts are first counted per commune or region and week or month.  What follows works on
those counts, whose number is fixed by the calendar and the commune lookup.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mortalis.functions.people import AGE_GROUPS
from mortalis.operators.analytics import fact_places, regions
from mortalis.operators.dimensions import commune_population, latest_population
from mortalis.operators.fact import reject_reason
from mortalis.operators.lookup import bounded
from mortalis.operators.register import DELIVERY_ORDER, type_register, with_cohort_flag
from mortalis.operators.reports import star

ALERT_LEVEL = 0.05
FIRST_SUNDAY = "2019-01-06"
AHEAD = 4  # weeks between the last week known and the one forecast
BASE_LEVELS = {"anio": "2020", "sexo": "Mujer", "grupo_etario": "Adulto", "zona_geografica": "Centro"}
LEVELS = {"anio": ("2020", "2021", "2022"), "sexo": ("Hombre", "Mujer"), "grupo_etario": tuple(name for _, name in AGE_GROUPS),
          "zona_geografica": ("Norte", "Centro", "Sur", "Austral")}


# ---------------------------------------------------------------- clusters
def commune_weeks(wh) -> tuple[DataFrame, DataFrame]:
    """The numbered weeks of the calendar, and for each commune and week its deaths and those
    expected if its region's deaths fell on communes by population.

    Communes without population in a year are left out of it, with their deaths.
    """
    weeks = (wh.dim_tiempo.groupBy("anio", "semana_anio")
             .agg(F.min("fecha_completa").alias("inicio"), F.max("fecha_completa").alias("fin"))
             .withColumn("semana", F.row_number().over(Window.orderBy("anio", "semana_anio"))))
    people = (commune_population(wh.population).where("poblacion > 0")
              .join(bounded(wh.communes.select("codigo_comuna", "codigo_region")), "codigo_comuna"))
    share = F.col("poblacion") / F.sum("poblacion").over(Window.partitionBy("codigo_region", "anio"))
    deaths = (star(wh, time=("semana_anio",), location=("codigo_comuna",))
              .groupBy("codigo_comuna", "anio", "semana_anio").agg(F.count("*").alias("n")))
    counted = (people.withColumn("parte", share).join(F.broadcast(weeks), "anio")
               .join(deaths, ["codigo_comuna", "anio", "semana_anio"], "left").fillna(0, ["n"]))
    in_region = F.sum("n").over(Window.partitionBy("codigo_region", "semana"))
    return weeks, counted.select("codigo_comuna", "semana", "n", (in_region * F.col("parte")).alias("esperadas"))


def commune_cluster_alerts(wh, level: float = ALERT_LEVEL) -> DataFrame:
    """Each commune's most unusual run of weeks: the one with the greatest likelihood ratio of
    its deaths against the number expected from its region.

    Every run that starts and ends with a week with deaths is scanned.  Running sums give its
    deaths and expectation as a difference of two rows, so a commune has at most half the
    square of the calendar's weeks to compare.  A run alerts if its ratio would be rare
    (``level``) even among all runs of all communes.
    """
    weeks, counted = commune_weeks(wh)
    so_far = Window.partitionBy("codigo_comuna").orderBy("semana")
    sums = (counted.withColumns({"c": F.sum("n").over(so_far), "e": F.sum("esperadas").over(so_far)}).where("n > 0"))
    first = sums.select("codigo_comuna", F.col("semana").alias("desde"), (F.col("c") - F.col("n")).alias("c0"),
                        (F.col("e") - F.col("esperadas")).alias("e0"))
    last = sums.select("codigo_comuna", F.col("semana").alias("hasta"), "c", "e")
    llr = F.col("observadas") * F.log(F.col("observadas") / F.col("esperadas")) - (F.col("observadas") - F.col("esperadas"))
    runs = (first.join(last, "codigo_comuna").where("desde <= hasta")
            .select("codigo_comuna", "desde", "hasta", (F.col("c") - F.col("c0")).alias("observadas"),
                    (F.col("e") - F.col("e0")).alias("esperadas"))
            .where("observadas > esperadas").withColumn("llr", llr))
    best = runs.groupBy("codigo_comuna").agg(F.max(F.struct(
        F.round("llr", 6).alias("a"), (-F.col("desde")).alias("b"), (-F.col("hasta")).alias("c"),
        "observadas", "esperadas", "llr")).alias("r"))
    w = F.broadcast(weeks.agg(F.count("*").alias("w")).crossJoin(wh.communes.agg(F.countDistinct("codigo_comuna").alias("m"))))
    start, end = (F.broadcast(weeks.select(F.col("semana").alias(k), day)) for k, day in (("desde", "inicio"), ("hasta", "fin")))
    return (best.select("codigo_comuna", (-F.col("r.b")).alias("desde"), (-F.col("r.c")).alias("hasta"), "r.observadas",
                        "r.esperadas", "r.llr")
            .join(start, "desde").join(end, "hasta").join(w)
            .select("codigo_comuna", "inicio", "fin", "observadas", "esperadas", "llr",
                    (F.col("llr") > F.log(F.col("m") * F.col("w") * (F.col("w") + 1) / 2 / level)).alias("alerta")))


# ---------------------------------------------------------------- forecast
def region_weeks(wh, first: str = FIRST_SUNDAY, last: str = "2022-12-25") -> DataFrame:
    """Deaths of every region in every week from Sunday to Saturday, zero-filled."""
    sunday = F.date_sub("fecha_completa", F.dayofweek("fecha_completa") - 1)
    counts = fact_places(wh).groupBy("codigo_region", sunday.alias("semana")).agg(F.count("*").alias("n"))
    weeks = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 7 days")))
    return (regions(wh).select("codigo_region", weeks.alias("semana"))
            .join(counts, ["codigo_region", "semana"], "left")
            .select("codigo_region", "semana", F.coalesce("n", F.lit(0)).alias("n")))


def signals(n: np.ndarray) -> np.ndarray:
    """What is known ``AHEAD`` weeks before each week, by region and week: the region's last
    count, its mean of four weeks, and its usual share of the country's last four weeks."""
    total = np.cumsum(n, 1)
    recent = (total - np.pad(total, ((0, 0), (4, 0)))[:, :-4]) / 4
    share = (total + 1) / (total.sum(0) + len(n))
    known = np.stack([n, recent, share * recent.sum(0)], -1)
    return np.pad(known, ((0, 0), (AHEAD, 0), (0, 0)))[:, :-AHEAD]


def forecasts(n: np.ndarray, first: int, penalty: float = 1.0) -> np.ndarray:
    """Forecasts of the counts ``n`` (region, week) for every week from ``first`` on.

    For each week a linear model of the ``signals`` is fitted to all regions over the weeks
    that were complete ``AHEAD`` weeks before it.  The penalty holds it near the mean of the
    three signals while there is little to learn from."""
    known, made = signals(n), []
    for week in range(first, n.shape[1]):
        x = known[:, AHEAD:max(week - AHEAD + 1, AHEAD)].reshape(-1, 3)
        y = n[:, AHEAD:max(week - AHEAD + 1, AHEAD)].ravel()
        scale = penalty * (1 + (x ** 2).mean() if len(x) else 1)
        weights = np.linalg.solve(x.T @ x + scale * np.eye(3), x.T @ y + scale / 3)
        made.append(np.maximum(known[:, week] @ weights, 0))
    return np.stack(made, 1)


def death_forecast(wh, first: str = "2022-01-02") -> DataFrame:
    """Each region's weekly deaths from ``first`` on, with the forecast made four weeks before
    and the naive one, the last count known then.

    One task fits the models: it gets one row per region and week, whatever the register's size.
    """
    def run(weeks: pd.DataFrame) -> pd.DataFrame:
        table = weeks.pivot(index="codigo_region", columns="semana", values="n").sort_index().sort_index(axis=1)
        n, start = table.to_numpy(float), int((table.columns < pd.Timestamp(first).date()).sum())
        tested = table.iloc[:, start:].stack().rename("defunciones").reset_index()
        return tested.assign(ingenua=n[:, start - AHEAD:-AHEAD].astype(int).ravel(), prediccion=forecasts(n, start).ravel())

    return region_weeks(wh).groupBy().applyInPandas(
        run, "codigo_region int, semana date, defunciones bigint, ingenua bigint, prediccion double")


# ---------------------------------------------------------------- risk factors
def poisson_fit(x: np.ndarray, deaths: np.ndarray, people: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood effects of a Poisson model with the population as its size, and
    their standard errors."""
    mean, effects = deaths + 0.5, np.zeros(x.shape[1])
    for _ in range(100):
        target = np.log(mean / people) + (deaths - mean) / mean
        information = (x * mean[:, None]).T @ x
        new = np.linalg.solve(information, (x * mean[:, None]).T @ target)
        done = np.abs(new - effects).max() < 1e-12
        effects, mean = new, people * np.exp(x @ new)
        if done:
            break
    return effects, np.sqrt(np.diag(np.linalg.inv((x * mean[:, None]).T @ x)))


def rate_ratios(cells: pd.DataFrame) -> pd.DataFrame:
    """One row per level of each factor; ``cells`` has one row per combination of levels."""
    sums = {(f, level): cells[cells[f] == level][["defunciones", "poblacion"]].sum() for f in LEVELS for level in LEVELS[f]}
    some = {f: [level for level in LEVELS[f] if sums[f, level]["defunciones"] > 0] for f in LEVELS}
    used = cells[(cells["poblacion"] > 0) & np.logical_and.reduce([cells[f].isin(some[f]) for f in LEVELS])]
    fitted = {}
    if len(used):
        base = {f: BASE_LEVELS[f] if BASE_LEVELS[f] in some[f] else some[f][0] for f in LEVELS}
        columns = [(f, level) for f in LEVELS for level in some[f] if level != base[f]]
        x = np.column_stack([np.ones(len(used)), *(used[f] == level for f, level in columns)]).astype(float)
        effects, errors = poisson_fit(x, used["defunciones"].to_numpy(float), used["poblacion"].to_numpy(float))
        fitted = {key: (np.exp(e), s) for key, e, s in zip(columns, effects[1:], errors[1:]) if base[key[0]] == BASE_LEVELS[key[0]]}
        fitted |= {(f, level): (1.0, None) for f, level in base.items() if level == BASE_LEVELS[f]}
    return pd.DataFrame([(f, level, int(n["defunciones"]), int(n["poblacion"]), *fitted.get((f, level), (None, None)))
                         for (f, level), n in sums.items()],
                        columns=["factor", "nivel", "defunciones", "poblacion", "razon", "error_estandar"])


def risk_factor_model(wh) -> DataFrame:
    """Death rate ratios by year, sex, age group and zone, each adjusted for the others.

    The model is fitted to one row per combination of levels (96), in one task.
    """
    keys = list(LEVELS)
    spine = wh.spark.range(1).select(*[F.lit(None).cast("string").alias(k) for k in keys])
    for k in keys:
        spine = spine.withColumn(k, F.explode(F.array(*map(F.lit, LEVELS[k]))))
    as_text = [F.col(k).cast("string").alias(k) for k in keys]
    deaths = (star(wh, location=("zona_geografica",), person=("sexo", "grupo_etario")).groupBy(*keys)
              .agg(F.count("*").alias("defunciones")).select(*as_text, "defunciones"))
    people = (latest_population(wh.population).join(bounded(wh.communes.select("codigo_comuna", "zona_geografica")), "codigo_comuna")
              .groupBy(*keys).agg(F.sum("poblacion").alias("poblacion")).select(*as_text, "poblacion"))
    cells = spine.join(deaths, keys, "left").join(people, keys, "left").fillna(0, ["defunciones", "poblacion"])
    return cells.groupBy().applyInPandas(
        lambda found: rate_ratios(found.sort_values(keys)),
        "factor string, nivel string, defunciones bigint, poblacion bigint, razon double, error_estandar double")


# ---------------------------------------------------------------- reports to the authorities
def known_changes(wh) -> DataFrame:
    """How each month's deliveries changed the known deaths: ``informe`` (first day of the month
    of arrival), ``codigo_region``, ``muerte`` (first day of the month of death) and ``cambio``.

    Each version of a record that is a valid COVID-19 death adds one when it arrives and takes
    it back when the next version arrives.  So one pass over the register, with one shuffle of
    a few narrow columns, gives what was known at the end of every month.
    """
    lines = type_register(with_cohort_flag(wh.tables.death_records), wh.tables.place_labels)
    places = bounded(wh.dim_ubicacion.select("codigo_comuna", "ubicacion_id", "codigo_region"), basis=wh.communes)
    valid = F.col("en_cohorte") & reject_reason(wh.start, wh.end).isNull()
    versions = (lines.join(places, "codigo_comuna", "left")
                .select("record_id", *DELIVERY_ORDER, F.when(valid, F.col("codigo_region")).alias("codigo_region"),
                        F.trunc("fecha", "month").alias("muerte")))
    following = F.lead("recibido_en").over(Window.partitionBy("record_id").orderBy(*DELIVERY_ORDER))
    month = lambda c: F.trunc(c, "month")
    events = F.explode(F.array(F.struct(month("recibido_en").alias("informe"), F.lit(1).alias("cambio")),
                               F.struct(month("siguiente").alias("informe"), F.lit(-1).alias("cambio"))))
    return (versions.withColumn("siguiente", following).where("codigo_region IS NOT NULL")
            .select("codigo_region", "muerte", events.alias("e"))
            .where("e.informe IS NOT NULL").groupBy("e.informe", "codigo_region", "muerte")
            .agg(F.sum("e.cambio").alias("cambio")).where("cambio != 0"))


def authority_report(wh, first: str = "2019-01-01") -> DataFrame:
    """For every month with deliveries from ``first`` on and every region: deaths of that month,
    all deaths, and corrections of earlier months, as known at the month's end."""
    start = F.lit(first).cast("date")
    changes = known_changes(wh).withColumn("informe", F.greatest("informe", start))
    reports = (wh.tables.death_records.select(F.trunc("recibido_en", "month").alias("informe")).distinct()
               .where(F.col("informe") >= start))
    by_report = changes.groupBy("informe", "codigo_region").agg(F.sum("cambio").alias("nuevas"))
    own = (changes.where("informe <= muerte").groupBy(F.col("muerte").alias("informe"), "codigo_region")
           .agg(F.sum("cambio").alias("defunciones")))
    keys = ["informe", "codigo_region"]
    rows = (regions(wh).select("codigo_region").crossJoin(F.broadcast(reports)).join(by_report, keys, "left")
            .join(own, keys, "left").fillna(0, ["nuevas", "defunciones"]))
    total = F.sum("nuevas").over(Window.partitionBy("codigo_region").orderBy("informe"))
    return rows.select(F.year("informe").alias("anio"), F.month("informe").alias("mes"), "codigo_region", "defunciones",
                       total.alias("acumuladas"), (F.col("nuevas") - F.col("defunciones")).alias("correcciones"))


def publish_reports(wh, path: str) -> DataFrame:
    """Stores the reports of all months after the last one published in ``path``, and returns
    all published ones.

    Published reports are never rewritten.  The newest month is published too, so call this
    once a month's last delivery has arrived.
    """
    spark = wh.spark
    schema = "codigo_region int, defunciones bigint, acumuladas bigint, correcciones bigint, anio int, mes int"
    store = lambda: spark.read.schema(schema).option("basePath", path).parquet(path)
    report = authority_report(wh)
    try:
        last = store().agg(F.max(F.col("anio") * 12 + F.col("mes"))).first()[0] or 0
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        last = 0
    (report.where(F.col("anio") * 12 + F.col("mes") > last).repartition("anio", "mes")
     .write.mode("append").partitionBy("anio", "mes").parquet(path))
    return store().select("anio", "mes", "codigo_region", "defunciones", "acumuladas", "correcciones")
