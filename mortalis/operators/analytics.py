"""Analyses over the warehouse: rates, waves, seasonality, cubes and trends.

Functions take a warehouse object (see ``mortalis.plans.warehouse``) plus
parameters.  Zero-filled series are built by exploding a date or month
sequence per region or commune row, so their size is fixed by the calendar
and the lookup, never by the number of deaths; the fact is always reduced
by a partial aggregate before it meets such a spine.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mortalis.functions import conform
from mortalis.functions.cohort import cohort_condition, matches_keywords, search_text
from mortalis.functions.people import AGE_GROUPS
from mortalis.operators.dimensions import latest_population
from mortalis.operators.lookup import bounded
from mortalis.operators.register import current_register, type_register
from mortalis.operators.reports import facts, star

FIRST_YEAR = 2019
LAST_YEAR = 2022
PER_100K = 100_000.0


def _count() -> Column:
    return F.count(F.lit(1))


def _years(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last))).alias("anio")


def _months(first: int, last: int) -> Column:
    """Struct (anio, mes) for every month of the years ``first..last``."""
    start = F.make_date(F.lit(first), F.lit(1), F.lit(1))
    end = F.make_date(F.lit(last), F.lit(12), F.lit(1))
    return F.explode(F.sequence(start, end, F.expr("interval 1 month"))).alias("_m")


def _days(first: str, last: str) -> Column:
    return F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("fecha")


def regions(wh) -> DataFrame:
    """Each region of the commune lookup with its current name."""
    return (wh.communes.groupBy("codigo_region")
            .agg(F.min("nombre_region").alias("nombre_region")))


def fact_places(wh) -> DataFrame:
    """Facts with date, commune code and region code."""
    return star(wh, time=("fecha_completa", "mes"), location=("codigo_comuna", "codigo_region"))


def region_population(wh) -> DataFrame:
    """Population per region and year from the latest estimates."""
    communes = bounded(wh.communes.select("codigo_comuna", "codigo_region"))
    return (latest_population(wh.population).join(communes, "codigo_comuna")
            .groupBy("codigo_region", "anio").agg(F.sum("poblacion").alias("poblacion")))


def _rate(deaths: Column, pop: Column) -> Column:
    return F.when(pop.isNotNull() & (pop != 0), deaths * PER_100K / pop)


# ---------------------------------------------------------------- waves, time
def daily_counts(wh) -> DataFrame:
    """Facts and summed age per date (one row per date with facts)."""
    return (star(wh, time=("fecha_completa",)).groupBy("fecha_completa")
            .agg(_count().alias("n"), F.sum("edad_fallecimiento").alias("edad_total")))


def wave_comparison(wh, waves: DataFrame) -> DataFrame:
    """Deaths, mean age and earliest peak day within each wave's inclusive range."""
    days = daily_counts(wh)
    w = bounded(waves.select("ola", "fecha_inicio", "fecha_fin"))
    inside = (days["fecha_completa"] >= w["fecha_inicio"]) & (days["fecha_completa"] <= w["fecha_fin"])
    joined = w.join(days, inside, "left")
    peak = F.max(F.when(F.col("n").isNotNull(),
                        F.struct(F.col("n"), (-F.unix_date("fecha_completa")).alias("neg"))))
    agg = joined.groupBy("ola", "fecha_inicio", "fecha_fin").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("defunciones"),
        (F.sum("edad_total") / F.sum("n")).cast("double").alias("edad_promedio"),
        peak.alias("_p"))
    return agg.select(
        "ola", "fecha_inicio", "fecha_fin", "defunciones", "edad_promedio",
        F.date_from_unix_date(-F.col("_p.neg")).alias("dia_pico"),
        F.coalesce(F.col("_p.n"), F.lit(0)).cast("bigint").alias("defunciones_pico"))


def monthly_series(wh, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """National facts per month of ``first..last``, zero-filled."""
    counts = star(wh, time=("mes",)).groupBy("anio", "mes").agg(_count().alias("n"))
    spine = (wh.spark.range(1).select(_months(first, last))
             .select(F.year("_m").alias("anio"), F.month("_m").alias("mes")))
    return (spine.join(counts, ["anio", "mes"], "left")
            .select("anio", "mes", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def seasonality_index(wh, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Mean deaths per calendar month over the mean of all months (empty months as zero)."""
    series = monthly_series(wh, first, last)
    per_month = series.groupBy("mes").agg(F.avg("n").cast("double").alias("media_mensual"))
    overall = F.avg("media_mensual").over(Window.partitionBy())
    return per_month.select("mes", "media_mensual",
                            F.when(overall != 0, F.col("media_mensual") / overall).alias("indice"))


def time_rollup(wh) -> DataFrame:
    """Counts along year > quarter > month with subtotals; ``nivel`` 0 month .. 3 total."""
    df = star(wh, time=("trimestre", "mes"))
    agg = df.rollup("anio", "trimestre", "mes").agg(_count().alias("defunciones"),
                                                    F.grouping_id().alias("_g"))
    nivel = (F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1)
             .when(F.col("_g") == 3, 2).otherwise(3))
    return agg.select("anio", "trimestre", "mes", nivel.cast("int").alias("nivel"), "defunciones")


def olap_cube(wh) -> DataFrame:
    """Counts for every subset of (year, zone, sex) with subtotals and the grand total."""
    df = star(wh, location=("zona_geografica",), person=("sexo",))
    return (df.cube("anio", "zona_geografica", "sexo")
            .agg(F.grouping_id().cast("int").alias("nivel"), _count().alias("defunciones")))


def epidemic_curve_weekly(wh) -> DataFrame:
    """Facts per Sunday-first week of each calendar year, zero-filled."""
    weeks = wh.dim_tiempo.groupBy("anio", "semana_anio").agg(F.min("fecha_completa").alias("inicio"))
    counts = (star(wh, time=("semana_anio",)).groupBy("anio", "semana_anio")
              .agg(_count().alias("n")))
    return (weeks.join(counts, ["anio", "semana_anio"], "left")
            .select("anio", "semana_anio", "inicio",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("defunciones")))


def weekend_holiday_effect(wh) -> DataFrame:
    """Mean daily facts on working days, weekends and holidays."""
    kind = (F.when(F.col("es_feriado"), F.lit("feriado"))
            .when(F.col("es_fin_semana"), F.lit("fin_de_semana")).otherwise(F.lit("laborable")))
    counts = facts(wh).groupBy("fecha_id").agg(_count().alias("n"))
    days = wh.dim_tiempo.select("fecha_id", kind.alias("tipo_dia"))
    return (days.join(counts, "fecha_id", "left").groupBy("tipo_dia")
            .agg(_count().alias("dias"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("defunciones"))
            .withColumn("media_diaria", F.col("defunciones") / F.col("dias")))


def region_daily_series(wh, first: str, last: str) -> DataFrame:
    """Facts per region and day for every region and day, zero-filled."""
    counts = (fact_places(wh).groupBy("codigo_region", F.col("fecha_completa").alias("fecha"))
              .agg(_count().alias("n")))
    spine = regions(wh).select("codigo_region", _days(first, last))
    return (spine.join(counts, ["codigo_region", "fecha"], "left")
            .select("codigo_region", "fecha", F.coalesce("n", F.lit(0)).cast("bigint").alias("defunciones")))


def rolling_seven_day_average(wh, first: str = "2019-01-01", last: str = "2022-12-31") -> DataFrame:
    """Daily facts per region with the trailing seven-day mean over a complete calendar."""
    series = region_daily_series(wh, first, last)
    w = Window.partitionBy("codigo_region").orderBy("fecha").rowsBetween(-6, 0)
    return series.withColumn("media_7d", F.avg("defunciones").over(w).cast("double"))


def trend_alerts(wh, days: int = 28, z: float = 3.0, first: str = "2019-01-01",
                 last: str = "2022-12-31") -> DataFrame:
    """Region-days whose facts exceed the mean of the preceding ``days`` by ``z`` deviations."""
    series = region_daily_series(wh, first, last)
    w = Window.partitionBy("codigo_region").orderBy("fecha").rowsBetween(-days, -1)
    scored = series.select("fecha", "codigo_region", "defunciones",
                           F.avg("defunciones").over(w).alias("media"),
                           F.stddev_pop("defunciones").over(w).alias("desviacion"))
    start = F.date_add(F.lit(first).cast("date"), days)
    return scored.where((F.col("fecha") >= start)
                        & (F.col("defunciones") > F.col("media") + z * F.col("desviacion")))


def region_monthly_series(wh, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    counts = fact_places(wh).groupBy("codigo_region", "anio", "mes").agg(_count().alias("n"))
    spine = (regions(wh).select("codigo_region", _months(first, last))
             .select("codigo_region", F.year("_m").alias("anio"), F.month("_m").alias("mes")))
    return (spine.join(counts, ["codigo_region", "anio", "mes"], "left")
            .select("codigo_region", "anio", "mes", F.coalesce("n", F.lit(0)).cast("bigint").alias("defunciones")))


def cumulative_deaths_by_region(wh) -> DataFrame:
    """Monthly and running facts per region over the 48 months, zero-filled."""
    series = region_monthly_series(wh)
    w = Window.partitionBy("codigo_region").orderBy("anio", "mes").rowsBetween(Window.unboundedPreceding, 0)
    return series.withColumn("acumuladas", F.sum("defunciones").over(w).cast("bigint"))


def trend_projection(wh, horizon: int = 6, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Least-squares line of monthly facts per region, projected ``horizon`` months, floored at 0."""
    series = region_monthly_series(wh, first, last).withColumn(
        "x", ((F.col("anio") - first) * 12 + F.col("mes") - 1).cast("double"))
    fit = series.groupBy("codigo_region").agg(
        F.regr_slope(F.col("defunciones").cast("double"), "x").alias("pendiente"),
        F.regr_intercept(F.col("defunciones").cast("double"), "x").alias("intercepto"))
    n0 = (last - first + 1) * 12
    ahead = fit.select("codigo_region", "pendiente", "intercepto",
                       F.explode(F.sequence(F.lit(n0), F.lit(n0 + horizon - 1))).alias("x"))
    return ahead.select(
        "codigo_region",
        (F.lit(first) + (F.col("x") / 12).cast("int")).cast("int").alias("anio"),
        (F.col("x") % 12 + 1).cast("int").alias("mes"),
        "pendiente", "intercepto",
        F.greatest(F.lit(0.0), F.col("intercepto") + F.col("pendiente") * F.col("x")).alias("proyeccion"))


def wave_detection(wh, smooth_days: int = 7, threshold_share: float = 0.25,
                   min_days: int = 14) -> DataFrame:
    """Epidemic waves found in the national daily series itself.

    The series is smoothed with a mean of ``smooth_days`` days around each day, so that
    peaks stay where they are; a wave is a
    maximal run of at least ``min_days`` days whose smoothed value is at
    least ``threshold_share`` of the series maximum.  The calendar fixes the
    series length, so the ordered window over it stays small at any scale.
    """
    counts = daily_counts(wh).select(F.col("fecha_completa").alias("fecha"), "n")
    spine = wh.dim_tiempo.select(F.col("fecha_completa").alias("fecha"))
    series = spine.join(counts, "fecha", "left").select("fecha", F.coalesce("n", F.lit(0)).alias("n"))
    order = Window.orderBy("fecha")
    smooth = series.withColumn("suavizado", F.avg("n").over(
        order.rowsBetween(-(smooth_days // 2), (smooth_days - 1) // 2)))
    top = F.max("suavizado").over(Window.partitionBy())
    flagged = smooth.withColumn("arriba", (top > 0) & (F.col("suavizado") >= top * threshold_share))
    starts = flagged.withColumn(
        "_start", F.col("arriba") & ~F.coalesce(F.lag("arriba").over(order), F.lit(False)))
    runs = starts.withColumn("_run", F.sum(F.col("_start").cast("int")).over(
        order.rowsBetween(Window.unboundedPreceding, 0))).where("arriba")
    waves = runs.groupBy("_run").agg(
        F.min("fecha").alias("inicio"), F.max("fecha").alias("fin"),
        F.max(F.struct("suavizado", (-F.unix_date("fecha")).alias("neg"))).alias("_p"),
        F.sum("n").cast("bigint").alias("defunciones"), _count().alias("dias"))
    waves = waves.where(F.col("dias") >= min_days)
    return waves.select(
        F.row_number().over(Window.orderBy("inicio")).cast("int").alias("ola"),
        "inicio", F.date_from_unix_date(-F.col("_p.neg")).alias("pico"), "fin", "dias", "defunciones",
        F.col("_p.suavizado").cast("double").alias("media_pico"))


# ---------------------------------------------------------------- geography
def mortality_rates_region(wh, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Yearly facts per 100,000 inhabitants by region, every region and year."""
    deaths = fact_places(wh).groupBy("codigo_region", "anio").agg(_count().alias("n"))
    spine = regions(wh).select("codigo_region", "nombre_region", _years(first, last))
    out = (spine.join(deaths, ["codigo_region", "anio"], "left")
           .join(region_population(wh), ["codigo_region", "anio"], "left"))
    d = F.coalesce("n", F.lit(0)).cast("bigint")
    return out.select(F.col("anio").cast("int"), "codigo_region", "nombre_region", d.alias("defunciones"),
                      F.col("poblacion").cast("bigint"), _rate(d, F.col("poblacion")).alias("tasa_100k"))


def region_rank_by_year(wh) -> DataFrame:
    """Regions ranked by rate within each year; ties share a rank."""
    rates = mortality_rates_region(wh).where(F.col("tasa_100k").isNotNull())
    w = Window.partitionBy("anio").orderBy(F.desc("tasa_100k"))
    return rates.select("anio", "codigo_region", "tasa_100k", F.rank().over(w).cast("int").alias("puesto"))


def commune_year_rates(wh, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    deaths = fact_places(wh).groupBy("codigo_comuna", "anio").agg(_count().alias("n"))
    pop = (latest_population(wh.population).groupBy("codigo_comuna", "anio")
           .agg(F.sum("poblacion").alias("poblacion")))
    spine = wh.communes.select("codigo_comuna", "codigo_region", _years(first, last))
    out = spine.join(deaths, ["codigo_comuna", "anio"], "left").join(pop, ["codigo_comuna", "anio"], "left")
    d = F.coalesce("n", F.lit(0)).cast("bigint")
    return out.select("codigo_comuna", "codigo_region", F.col("anio").cast("int"), d.alias("defunciones"),
                      F.col("poblacion").cast("bigint"), _rate(d, F.col("poblacion")).alias("tasa_100k"))


def mortality_rates_commune(wh) -> DataFrame:
    """Yearly facts per 100,000 inhabitants by commune, communes without deaths included."""
    return commune_year_rates(wh).drop("codigo_region")


def commune_rate_smoothing(wh) -> DataFrame:
    """Empirical-Bayes shrinkage of commune rates toward their region's rate.

    Per region and year, the method of moments gives the between-commune
    variance of true rates ``A = s2 - R / mean_pop`` (floored at 0), where
    ``R`` is the region's pooled rate and ``s2`` the population-weighted
    variance of commune rates.  Each commune's weight is
    ``A / (A + R / pop)``: small communes lean on the region, large ones on
    their own count.
    """
    c = commune_year_rates(wh).where(F.col("poblacion") > 0).withColumn(
        "tasa_c", F.col("defunciones") / F.col("poblacion"))
    g = Window.partitionBy("codigo_region", "anio")
    pooled = F.sum("defunciones").over(g) / F.sum("poblacion").over(g)
    with_r = c.withColumn("tasa_r", pooled).withColumn("pob_media", F.avg("poblacion").over(g))
    s2 = (F.sum(F.col("poblacion") * (F.col("tasa_c") - F.col("tasa_r")) ** 2).over(g)
          / F.sum("poblacion").over(g))
    between = F.greatest(F.lit(0.0), s2 - F.col("tasa_r") / F.col("pob_media"))
    scored = with_r.withColumn("var_entre", between)
    denom = F.col("var_entre") + F.col("tasa_r") / F.col("poblacion")
    weight = F.when(denom > 0, F.col("var_entre") / denom).otherwise(F.lit(0.0))
    scored = scored.withColumn("peso", weight)
    return scored.select(
        "codigo_comuna", "codigo_region", "anio", "defunciones", "poblacion",
        (F.col("tasa_c") * PER_100K).alias("tasa_cruda"), (F.col("tasa_r") * PER_100K).alias("tasa_region"),
        "peso",
        ((F.col("peso") * F.col("tasa_c") + (1 - F.col("peso")) * F.col("tasa_r")) * PER_100K)
        .alias("tasa_suavizada"))


def commune_heat_table(wh) -> DataFrame:
    """Commune-by-month fact counts, one column per month."""
    df = star(wh, time=("mes",), location=("codigo_comuna", "nombre_comuna"))
    months = [F.count_if(F.col("mes") == m).alias(f"mes_{m:02d}") for m in range(1, 13)]
    return df.groupBy("codigo_comuna", "anio", "nombre_comuna").agg(*months)


def density_correlation(wh, threshold: float = 150.0) -> DataFrame:
    """Pearson correlation of density with the all-year rate, and urban versus rural rates."""
    deaths = facts(wh).groupBy("ubicacion_id").agg(_count().alias("n"))
    c = (wh.dim_ubicacion.where(F.col("densidad_poblacional").isNotNull() & (F.col("poblacion_estimada") > 0))
         .join(deaths, "ubicacion_id", "left")
         .select(F.col("densidad_poblacional").cast("double").alias("dens"),
                 F.col("poblacion_estimada").cast("double").alias("pop"),
                 F.coalesce("n", F.lit(0)).cast("double").alias("n")))
    c = c.withColumn("tasa", F.col("n") * PER_100K / F.col("pop"))
    urban = F.col("dens") >= threshold

    def group_rate(cond: Column) -> Column:
        pop = F.sum(F.when(cond, F.col("pop")))
        return F.when(pop > 0, F.sum(F.when(cond, F.col("n"))) * PER_100K / pop)

    sd = F.stddev_samp("dens") * F.stddev_samp("tasa")
    return c.agg(
        _count().alias("n_comunas"),
        F.when((_count() >= 2) & (sd > 0), F.covar_samp("dens", "tasa") / sd).alias("pearson"),
        group_rate(urban).alias("tasa_urbana"),
        group_rate(~urban).alias("tasa_rural"))


def place_of_death_share(wh) -> DataFrame:
    """Share of each place type within each year and current region."""
    df = star(wh, location=("nombre_region",), place=("tipo_lugar",))
    counts = df.groupBy("anio", "nombre_region", "tipo_lugar").agg(_count().alias("defunciones"))
    w = Window.partitionBy("anio", "nombre_region")
    return counts.withColumn("share", F.col("defunciones") / F.sum("defunciones").over(w))


def hospital_load(wh) -> DataFrame:
    """Monthly in-facility facts per hospital bed, by region."""
    df = star(wh, time=("mes",), location=("codigo_region",), place=("es_establecimiento_salud",))
    deaths = (df.where("es_establecimiento_salud").groupBy("anio", "mes", "codigo_region")
              .agg(_count().alias("defunciones")))
    beds = wh.communes.groupBy("codigo_region").agg(F.sum("camas").cast("bigint").alias("camas"))
    return (deaths.join(beds, "codigo_region", "left")
            .select("anio", "mes", "codigo_region", "defunciones", "camas",
                    F.when(F.col("camas") > 0, F.col("defunciones") / F.col("camas")).alias("por_cama")))


def age_standardized_rates(wh, standard_year: int = 2020, first: int = FIRST_YEAR,
                           last: int = LAST_YEAR) -> DataFrame:
    """Crude and directly age-standardised rates per region and year."""
    communes = bounded(wh.communes.select("codigo_comuna", "codigo_region"))
    pop = (latest_population(wh.population).join(communes, "codigo_comuna")
           .groupBy("codigo_region", "anio", "grupo_etario").agg(F.sum("poblacion").alias("pop")))
    weights = (latest_population(wh.population).where(F.col("anio") == standard_year)
               .groupBy("grupo_etario").agg(F.sum("poblacion").cast("double").alias("peso")))
    deaths = (star(wh, location=("codigo_region",), person=("grupo_etario",))
              .groupBy("codigo_region", "anio", "grupo_etario").agg(_count().alias("d")))
    groups = [g for _, g in AGE_GROUPS]
    spine = (regions(wh).select("codigo_region", _years(first, last))
             .select("*", F.explode(F.array(*[F.lit(g) for g in groups])).alias("grupo_etario")))
    cells = (spine.join(deaths, ["codigo_region", "anio", "grupo_etario"], "left")
             .join(pop, ["codigo_region", "anio", "grupo_etario"], "left")
             .join(F.broadcast(weights), "grupo_etario", "left")
             .withColumn("d", F.coalesce("d", F.lit(0))))
    ok = F.col("pop").isNotNull() & (F.col("pop") > 0)
    agg = cells.groupBy("anio", "codigo_region").agg(
        F.sum("d").alias("dt"), F.sum("pop").alias("pt"),
        F.count_if(~ok).alias("bad"),
        F.sum(F.when(ok, F.col("d") / F.col("pop") * F.col("peso"))).alias("ws"),
        F.sum("peso").alias("wt"))
    return agg.select(
        F.col("anio").cast("int"), "codigo_region",
        F.when(F.col("pt") > 0, F.col("dt") * PER_100K / F.col("pt")).alias("tasa_cruda"),
        F.when((F.col("bad") == 0) & (F.col("wt") > 0), F.col("ws") * PER_100K / F.col("wt"))
        .alias("tasa_estandarizada"))


# ---------------------------------------------------------------- people
def sex_differences(wh) -> DataFrame:
    """Male-to-female ratio and mean-age gap per age group, all four groups."""
    groups = wh.dim_persona.select("grupo_etario").distinct()
    df = star(wh, person=("grupo_etario", "sexo"))
    man, woman = F.col("sexo") == "Hombre", F.col("sexo") == "Mujer"
    agg = df.groupBy("grupo_etario").agg(
        F.count_if(man).alias("hombres"), F.count_if(woman).alias("mujeres"),
        F.avg(F.when(man, F.col("edad_fallecimiento"))).alias("edad_hombres"),
        F.avg(F.when(woman, F.col("edad_fallecimiento"))).alias("edad_mujeres"))
    out = groups.join(agg, "grupo_etario", "left")
    h = F.coalesce("hombres", F.lit(0)).cast("bigint")
    m = F.coalesce("mujeres", F.lit(0)).cast("bigint")
    return out.select("grupo_etario", h.alias("hombres"), m.alias("mujeres"),
                      F.when(m > 0, h / m).alias("razon"),
                      F.col("edad_hombres").cast("double"), F.col("edad_mujeres").cast("double"),
                      (F.col("edad_hombres") - F.col("edad_mujeres")).cast("double").alias("brecha"))


def age_quantiles_by_year(wh) -> DataFrame:
    """Exact quartiles (linear interpolation), min and max of age per year."""
    q = F.percentile(F.col("edad_fallecimiento"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = facts(wh).groupBy("anio").agg(
        _count().alias("n"), q.alias("_q"), F.min("edad_fallecimiento").alias("minimo"),
        F.max("edad_fallecimiento").alias("maximo"))
    return agg.select("anio", "n", F.col("_q")[0].cast("double").alias("q1"),
                      F.col("_q")[1].cast("double").alias("mediana"),
                      F.col("_q")[2].cast("double").alias("q3"),
                      F.col("minimo").cast("int"), F.col("maximo").cast("int"))


def approx_age_quantiles(wh, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile per year (rank error at most n / accuracy)."""
    q = F.percentile_approx("edad_fallecimiento", [0.5, 0.9], accuracy)
    agg = facts(wh).groupBy("anio").agg(_count().alias("n"), q.alias("_q"))
    return agg.select("anio", "n", F.col("_q")[0].cast("int").alias("mediana_aprox"),
                      F.col("_q")[1].cast("int").alias("p90_aprox"))


# ---------------------------------------------------------------- register-wide
def coded_records(wh) -> DataFrame:
    """Current version of every record, typed, with a conformed main-cause code."""
    return wh.typed_current.where(F.col("codigo_diag").isNotNull())


def approx_distinct_causes(wh, rsd: float = 0.01) -> DataFrame:
    """Records and approximate distinct main-cause codes per region (HyperLogLog++)."""
    communes = bounded(wh.communes.select("codigo_comuna", "codigo_region"))
    df = coded_records(wh).join(communes, "codigo_comuna")
    return df.groupBy("codigo_region").agg(
        _count().alias("registros"), F.approx_count_distinct("codigo_diag", rsd).alias("causas_aprox"))


def heavy_hitter_causes(wh, share: float = 0.01) -> DataFrame:
    """Main-cause codes holding at least ``share`` of all coded records.

    Counts per code are exact: the partial aggregate already bounds what
    crosses the network to one row per code and task.
    """
    counts = coded_records(wh).groupBy("codigo_diag").agg(_count().alias("registros_aprox"))
    total = F.sum("registros_aprox").over(Window.partitionBy())
    return (counts.withColumn("_n", total)
            .where(F.col("registros_aprox") >= F.col("_n") * share)
            .select("codigo_diag", "registros_aprox"))


def stratified_sample(wh, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of current records, stratified by year of death.

    Each record is kept when a seeded hash of its id falls below
    ``fraction``: independent per record, identical for a given seed
    whatever the partitioning, and applied at the same rate in every stratum.
    """
    scale = 1_000_000
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("record_id")), F.lit(scale))
    return (wh.typed_current.where(u < int(round(fraction * scale)))
            .select("record_id", F.year("fecha").alias("estrato"), "lote", "linea", "recibido_en"))


def excess_mortality(wh, first_base: int = 2015, last_base: int = 2019,
                     first: int = 2020, last: int = 2022) -> DataFrame:
    """All-cause deaths per month against the mean of the same month in the base years."""
    dated = wh.typed_current.where(F.col("fecha").isNotNull())
    counts = (dated.where(F.year("fecha").between(first_base, last))
              .groupBy(F.year("fecha").alias("anio"), F.month("fecha").alias("mes"))
              .agg(_count().alias("n")))
    spine = (wh.spark.range(1).select(_months(first_base, last))
             .select(F.year("_m").alias("anio"), F.month("_m").alias("mes")))
    full = spine.join(counts, ["anio", "mes"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    base_years = last_base - first_base + 1
    expected = (full.where(F.col("anio").between(first_base, last_base)).groupBy("mes")
                .agg((F.sum("n") / F.lit(base_years)).cast("double").alias("esperadas")))
    obs = full.where(F.col("anio").between(first, last))
    return (obs.join(expected, "mes")
            .select("anio", "mes", F.col("n").cast("bigint").alias("observadas"), "esperadas",
                    (F.col("n") - F.col("esperadas")).alias("exceso"))
            .withColumn("p_score", F.when(F.col("esperadas") != 0, F.col("exceso") / F.col("esperadas"))))


def covid_share_of_all_deaths(wh, first: int = 2020, last: int = 2022) -> DataFrame:
    """Monthly share of all current records that are in the COVID-19 cohort."""
    # Typed and searched before the merge, which then moves a date and a flag per line.
    dated = current_register(type_with_flag(wh, wh.tables.death_records)).where(F.year("fecha").between(first, last))
    counts = (dated.groupBy(F.year("fecha").alias("anio"), F.month("fecha").alias("mes"))
              .agg(_count().alias("total"), F.count_if("en_cohorte").alias("covid")))
    spine = (wh.spark.range(1).select(_months(first, last))
             .select(F.year("_m").alias("anio"), F.month("_m").alias("mes")))
    out = spine.join(counts, ["anio", "mes"], "left")
    t = F.coalesce("total", F.lit(0)).cast("bigint")
    c = F.coalesce("covid", F.lit(0)).cast("bigint")
    return out.select("anio", "mes", t.alias("total"), c.alias("covid"),
                      F.when(t > 0, c / t).alias("share"))


def type_with_flag(wh, records: DataFrame) -> DataFrame:
    flagged = records.withColumn("en_cohorte", cohort_condition(records.columns))
    return type_register(flagged, wh.tables.place_labels)


MAIN_CAUSE_COLUMNS: tuple[str, ...] = ("diag1", "capitulo_diag1", "glosa_capitulo_diag1", "glosa_grupo_diag1",
                                       "glosa_categoria_diag1", "glosa_subcategoria_diag1")
SECONDARY_CAUSE_COLUMNS: tuple[str, ...] = ("diag2", "capitulo_diag2", "glosa_categoria_diag2",
                                            "glosa_subcategoria_diag2")


def secondary_cause_deaths(wh) -> DataFrame:
    """Records matching the cohort rule only through their secondary cause."""
    only_second = (matches_keywords(search_text(SECONDARY_CAUSE_COLUMNS))
                   & ~matches_keywords(search_text(MAIN_CAUSE_COLUMNS)))
    picked = wh.cohort.where(only_second)
    return (picked.groupBy(F.year(conform.parse_date(F.col("fecha_def"))).alias("anio"),
                           F.trim(F.col("capitulo_diag1")).alias("capitulo_diag1"))
            .agg(_count().alias("defunciones")))


def cause_pair_counts(wh) -> DataFrame:
    """Main and secondary cause code pairs among current cohort records."""
    df = wh.cohort.where(F.col("diag1").isNotNull() & F.col("diag2").isNotNull())
    pairs = (df.groupBy(conform.conform_code(F.col("diag1")).alias("causa_principal"),
                        conform.conform_code(F.col("diag2")).alias("causa_secundaria"))
             .agg(_count().alias("registros")))
    return pairs.withColumn("share", F.col("registros") / F.sum("registros").over(Window.partitionBy()))


def delay_nowcast(records: DataFrame, as_of: str = "2022-12-31", horizon_days: int = 90) -> DataFrame:
    """Nowcast of deaths per day for the ``horizon_days`` before ``as_of``.

    Only lines that had arrived by the end of ``as_of`` (UTC) are used, but all of them,
    however late.  Among the records whose death lies at least ``k`` days back and that
    arrived within ``k`` days, h(k) is the share that took exactly ``k``.  The share of a
    day's deaths known after ``e`` days is then the product of 1 - h(k) over all k > e.
    Each recent day's known count is divided by it.  The final count from the whole
    register is returned beside it for evaluation.
    """
    from mortalis.operators.register import first_register
    cut = F.lit(as_of).cast("date")
    first = (first_register(records.where(conform.utc_date(F.col("recibido_en")) <= cut))
             .select(conform.parse_date(F.col("fecha_def")).alias("fecha"),
                     conform.utc_date(F.col("recibido_en")).alias("llegada")).where(F.col("fecha") <= cut))
    delay = F.greatest(F.lit(0), F.datediff("llegada", "fecha"))
    each = first.groupBy(delay.alias("retraso"), F.datediff(cut, "fecha").alias("edad")).agg(_count().alias("n"))
    zero = F.lit(0).cast("long")
    spine = records.sparkSession.range(horizon_days).select(F.col("id").cast("int").alias("dias_transcurridos"))
    # One histogram over days: records by delay and by age.  Its rows are days, so the
    # running sums stay small whatever the register's size.
    days = (each.select("retraso", "n", zero).union(each.select("edad", zero, "n"))
            .union(spine.select("dias_transcurridos", zero, zero)).toDF("k", "con_retraso", "con_edad")
            .groupBy("k").agg(F.sum("con_retraso").alias("con_retraso"), F.sum("con_edad").alias("con_edad")))
    up, later = Window.orderBy("k"), Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, -1)
    at_risk = F.sum("con_retraso").over(up) - F.sum("con_edad").over(up) + F.col("con_edad")
    hazard = F.when(F.col("con_retraso") > 0, F.col("con_retraso") / at_risk).otherwise(0.0)
    log_stays = F.when(F.col("h") < 1, F.log1p(-F.col("h"))).otherwise(float("-inf"))
    known = (days.withColumn("h", hazard)
             .select(F.col("k").alias("dias_transcurridos"),
                     F.exp(F.coalesce(F.sum(log_stays).over(later), F.lit(0.0))).alias("prob_reportado")))
    recent = (first.groupBy(F.datediff(cut, "fecha").alias("dias_transcurridos")).agg(_count().alias("reportadas")))
    final = (first_register(records).groupBy(F.datediff(cut, conform.parse_date(F.col("fecha_def")))
                                             .alias("dias_transcurridos")).agg(_count().alias("definitivas")))
    reported, share = F.coalesce("reportadas", zero), F.col("prob_reportado")
    return (spine.join(known, "dias_transcurridos").join(recent, "dias_transcurridos", "left")
            .join(final, "dias_transcurridos", "left")
            .select(F.date_sub(cut, F.col("dias_transcurridos")).alias("fecha"), reported.alias("reportadas"),
                    "dias_transcurridos", share, F.when(share > 0, reported / share).alias("estimadas"),
                    F.coalesce("definitivas", zero).alias("definitivas")))


SEXES: tuple[str, ...] = ("Hombre", "Mujer")


def age_sex_rates(wh, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Yearly COVID-19 deaths per 100,000 by sex and age group, every cell zero-filled.

    Deaths come from the facts (sex and group of their person key);
    populations are the latest estimates summed over communes.  Deaths of
    unspecified sex are outside every cell.
    """
    deaths = (star(wh, person=("sexo", "grupo_etario")).where(F.col("sexo").isin(*SEXES))
              .groupBy("anio", "sexo", "grupo_etario").agg(_count().alias("d")))
    pop = (latest_population(wh.population).groupBy("anio", "sexo", "grupo_etario")
           .agg(F.sum("poblacion").alias("poblacion")))
    spine = (wh.spark.range(1).select(_years(first, last))
             .select("anio", F.explode(F.array(*[F.lit(s) for s in SEXES])).alias("sexo"))
             .select("anio", "sexo", F.explode(F.array(*[F.lit(g) for _, g in AGE_GROUPS])).alias("grupo_etario")))
    out = (spine.join(deaths, ["anio", "sexo", "grupo_etario"], "left")
           .join(pop, ["anio", "sexo", "grupo_etario"], "left"))
    d = F.coalesce("d", F.lit(0)).cast("bigint")
    return out.select(F.col("anio").cast("int"), "sexo", "grupo_etario", d.alias("defunciones"),
                      F.col("poblacion").cast("bigint"), _rate(d, F.col("poblacion")).alias("tasa_100k"))


def excess_mortality_by_region(wh, first_base: int = 2015, last_base: int = 2019,
                               first: int = 2020, last: int = 2022) -> DataFrame:
    """All-cause deaths per region and month against the same region's mean for that
    month over the base years.  Records count once (current version) and need a
    readable date and a commune of the lookup."""
    communes = bounded(wh.communes.select("codigo_comuna", "codigo_region"))
    dated = (wh.typed_current.where(F.col("fecha").isNotNull()
                                    & F.year("fecha").between(first_base, last))
             .join(communes, "codigo_comuna"))
    counts = (dated.groupBy("codigo_region", F.year("fecha").alias("anio"), F.month("fecha").alias("mes"))
              .agg(_count().alias("n")))
    spine = (regions(wh).select("codigo_region", _months(first_base, last))
             .select("codigo_region", F.year("_m").alias("anio"), F.month("_m").alias("mes")))
    full = (spine.join(counts, ["codigo_region", "anio", "mes"], "left")
            .withColumn("n", F.coalesce("n", F.lit(0))))
    base_years = last_base - first_base + 1
    expected = (full.where(F.col("anio").between(first_base, last_base)).groupBy("codigo_region", "mes")
                .agg((F.sum("n") / F.lit(base_years)).cast("double").alias("esperadas")))
    obs = full.where(F.col("anio").between(first, last))
    return (obs.join(expected, ["codigo_region", "mes"])
            .select("codigo_region", "anio", "mes", F.col("n").cast("bigint").alias("observadas"), "esperadas",
                    (F.col("n") - F.col("esperadas")).alias("exceso"))
            .withColumn("p_score", F.when(F.col("esperadas") != 0, F.col("exceso") / F.col("esperadas"))))
