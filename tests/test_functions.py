"""Column functions: cohort search, typing, calendar and age banding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mortalis.functions import calendar as cal
from mortalis.functions import conform, people
from mortalis.functions.cohort import cohort_condition, keyword_pattern
from mortalis.operators.dimensions import dim_person, dim_time

CAUSES = "diag1 string, glosa_subcategoria_diag1 string, diag2 string, otra string"


@pytest.mark.parametrize("row, pattern, literal", [
    (("U07.1", None, None, "x"), True, True),            # dotted confirmed code
    (("U071", None, None, "x"), False, False),           # undotted code alone does not match
    (("U07X1", None, None, "x"), True, False),           # the dot stands for any character
    (("U07", "1 de prueba", None, "x"), True, False),    # a match may span adjacent columns
    (("U07", None, "1", "x"), False, False),             # a null in between blocks it ('nan')
    (("I219", "Infección por CORONAVIRUS", None, "x"), True, True),
    (("I219", "Infarto", "u07.2", "x"), True, True),     # secondary column
    (("I219", "Infarto", None, "covid"), False, False),  # keyword outside cause columns
    ((None, None, None, None), False, False),
])
def test_cohort_rule(spark, row, pattern, literal):
    df = spark.createDataFrame([row], CAUSES)
    got = df.select(cohort_condition(df.columns).alias("p"),
                    cohort_condition(df.columns, literal=True).alias("l")).first()
    assert (got.p, got.l) == (pattern, literal)


def test_no_cause_column_raises():
    with pytest.raises(ValueError):
        cohort_condition(["a", "b"])


def test_keyword_patterns_match_like_plain_alternation():
    import re
    texts = ["u07x1", "u071", "u07.1", "a covid b", "coronaviru", "sars-cov2", "u07 2", "u07\n1", "nan nan"]
    for literal in (False, True):
        words = ["covid", "coronavirus", "sars-cov", "u07.1", "u07.2"]
        plain = re.compile("(?s)" + "|".join(re.escape(w) if literal else w for w in words))
        factored = re.compile(keyword_pattern(literal=literal))
        assert [bool(plain.search(t)) for t in texts] == [bool(factored.search(t)) for t in texts]
    assert keyword_pattern(["a+b", "c"]) == "(?s)(?:a+b|c)"


def test_typing_rules(spark):
    rows = [(" 2021", "2021-02-29", " hombre ", "1", "85.0", " 13101", " u07.1", "Hospital o Clínica"),
            ("20x1", "15/03/2021", "MUJER", "2", "NA", "13199", "U072", None),
            (None, "0000-00-00", "Indeterminado", "9", "40", None, "J189", "Lugar raro"),
            ("2021", "2021-3-5", None, "1", "85.5", "1e3", None, "Domicilio")]
    df = spark.createDataFrame(rows, "anio string, fecha_def string, sexo_nombre string, edad_tipo string, "
                                     "edad_cant string, cod_comuna string, diag1 string, lugar string")
    code = conform.conform_code(F.col("diag1"))
    out = df.select(conform.parse_int(F.col("anio")).alias("anio"),
                    conform.parse_date(F.col("fecha_def")).alias("fecha"),
                    conform.conform_sex(F.col("sexo_nombre")).alias("sexo"),
                    conform.age_in_years(F.col("edad_tipo"), F.col("edad_cant")).alias("edad"),
                    conform.parse_int(F.col("cod_comuna")).alias("comuna"),
                    code.alias("code"), conform.case_type(code).alias("tipo")).collect()
    assert [tuple(r) for r in out] == [
        (2021, None, "Hombre", 85, 13101, "U071", "Confirmado"),
        (None, dt.date(2021, 3, 15), "Mujer", 0, 13199, "U072", "Sospechoso"),
        (None, None, "No especificado", None, None, "J189", "Relacionado"),
        (2021, None, "No especificado", None, None, None, None),
    ]


@pytest.mark.parametrize("day, dow, week", [
    ("2019-01-01", 3, 0), ("2019-12-30", 2, 52), ("2020-02-29", 7, 8),
    ("2021-01-01", 6, 0), ("2021-01-03", 1, 1), ("2022-12-31", 7, 52),
])
def test_sunday_first_weeks(spark, day, dow, week):
    r = spark.range(1).select(F.lit(day).cast("date").alias("d")).select(
        cal.day_of_week(F.col("d")).alias("dow"), cal.week_of_year(F.col("d")).alias("w")).first()
    assert (r.dow, r.w) == (dow, week)


def test_calendar_dimension(spark):
    cal_df = dim_time(spark)
    assert cal_df.count() == 1461
    assert cal_df.where("es_fin_semana").count() == 417
    assert cal_df.where("anio = 2019 and semana_anio = 0").count() + \
        cal_df.where("anio > 2019 and semana_anio = 0").count() == 12
    first = cal_df.orderBy("fecha_id").first()
    assert (first.fecha_id, first.nombre_mes, first.nombre_dia, first.semestre) == (20190101, "January",
                                                                                   "Tuesday", 1)
    assert dim_time(spark, "2022-01-02", "2022-01-01").count() == 0


def test_calendar_holidays(spark):
    hol = spark.createDataFrame([(dt.date(2020, 1, 1), "x", "civil"), (dt.date(2020, 1, 1), "y", "civil")],
                                "fecha date, nombre string, tipo string")
    cal_df = dim_time(spark, holidays=hol)
    assert cal_df.count() == 1461
    assert [r.fecha_id for r in cal_df.where("es_feriado").collect()] == [20200101]


@pytest.mark.parametrize("age, band, group, decade", [
    (0, "Menor a 1 año", "Infantil", "0s"), (1, "1-4 años", "Infantil", "0s"), (4, "1-4 años", "Infantil", "0s"),
    (5, "5-9 años", "Infantil", "0s"), (14, "10-14 años", "Infantil", "10s"),
    (15, "15-19 años", "Juvenil", "10s"), (29, "20-29 años", "Juvenil", "20s"),
    (30, "30-39 años", "Adulto", "30s"), (59, "50-59 años", "Adulto", "50s"),
    (60, "60-69 años", "Adulto Mayor", "60s"), (89, "80-89 años", "Adulto Mayor", "80s"),
    (90, "90+ años", "Adulto Mayor", "90s"), (110, "90+ años", "Adulto Mayor", "110s"),
])
def test_age_bands(spark, age, band, group, decade):
    r = spark.range(1).select(F.lit(age).alias("a")).select(
        people.age_band(F.col("a")).alias("b"), people.age_group(F.col("a")).alias("g"),
        people.age_decade(F.col("a")).alias("d")).first()
    assert (r.b, r.g, r.d) == (band, group, decade)


def test_person_dimension(spark):
    p = dim_person(spark)
    assert p.count() == 333
    counts = {r.grupo_etario: r["count"] for r in p.groupBy("grupo_etario").count().collect()}
    assert counts == {"Infantil": 45, "Juvenil": 45, "Adulto": 90, "Adulto Mayor": 153}
    r = p.where("edad = 40 and sexo = 'Mujer'").first()
    assert r.persona_id == 40 * 3 + 2


def test_mean_rounds_half_up(spark):
    r = spark.range(1).select(conform.mean_half_up(F.lit(1), F.lit(8), 2, 5).alias("a"),
                              conform.mean_half_up(F.lit(5), F.lit(8), 2, 5).alias("b")).first()
    assert (str(r.a), str(r.b)) == ("0.13", "0.63")
