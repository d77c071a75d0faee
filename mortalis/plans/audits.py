"""Data-quality and delivery audits of the raw register and its lookups.

Parquet tables do not enforce keys, domains or lengths, so each declared
constraint is checked by a job that counts or lists its violations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mortalis.functions import conform
from mortalis.operators import profiles
from mortalis.operators.lookup import bounded
from mortalis.operators.register import (current_register, type_register, with_cohort_flag)
from mortalis.sources.tables import REGISTER_TEXT_COLUMNS, read_table

# Typed fields the warehouse load requires.
REQUIRED_TYPED: tuple[str, ...] = ("anio", "fecha", "sexo", "edad", "codigo_comuna", "codigo_diag",
                                   "tipo_lugar")

# Keys that must be unique, per table.
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("death_records", ("lote", "linea")),
    ("death_records", ("record_id",)),
    ("communes", ("codigo_comuna",)),
    ("population_estimates", ("codigo_comuna", "anio", "sexo", "grupo_etario")),
    ("vaccinations", ("codigo_comuna", "semana", "dosis")),
    ("icd_codes", ("codigo_subcategoria",)),
    ("holidays", ("fecha",)),
)

# Enumerations of the warehouse and the raw or lookup fields that feed them.
DOMAINS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("death_records", "sexo_nombre", conform.SEX_LABELS),
    ("death_records", "edad_tipo", ("1", "2", "3", "4")),
    ("death_records", "lugar_defuncion", conform.PLACE_TYPES),
    ("communes", "zona_geografica", ("Norte", "Centro", "Sur", "Austral")),
    ("population_estimates", "grupo_etario", ("Infantil", "Juvenil", "Adulto", "Adulto Mayor")),
)

# Text lengths of the warehouse columns that will hold each source field.
LENGTH_LIMITS: tuple[tuple[str, str, int], ...] = (
    ("death_records", "comuna", 100),
    ("death_records", "nombre_region", 100),
    ("death_records", "diag1", 10),
    ("death_records", "glosa_capitulo_diag1", 255),
    ("death_records", "glosa_grupo_diag1", 255),
    ("death_records", "glosa_categoria_diag1", 255),
    ("death_records", "glosa_subcategoria_diag1", 500),
    ("icd_codes", "glosa_subcategoria", 500),
)

# Fields the documents claim are always complete.
CLAIMED_COMPLETE: tuple[str, ...] = ("fecha_def", "sexo_nombre", "edad_cant", "cod_comuna",
                                     "nombre_region", "diag1")

LATE_AFTER_DAYS = 60


def _records(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "death_records")


def _typed(spark, base_dir, records: DataFrame | None = None) -> DataFrame:
    recs = records if records is not None else _records(spark, base_dir)
    return type_register(recs, read_table(spark, base_dir, "place_labels"))


def null_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls in the typed fields the warehouse requires, one row per field."""
    typed = _typed(spark, base_dir)
    counts = typed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED_TYPED])
    rows = profiles.measures_to_rows(counts, REQUIRED_TYPED, "columna", "violaciones")
    return rows.select(F.lit("typed_register").alias("tabla"), F.lit("not_null").alias("regla"),
                       "columna", "violaciones")


def _key_text(c: Column, dtype: str) -> Column:
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def duplicate_keys(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Key values carried by more than one row of ``df``."""
    types = dict(df.dtypes)
    value = F.concat_ws("|", *[F.coalesce(_key_text(F.col(c), types[c]), F.lit("")) for c in key])
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("filas")).where(F.col("filas") > 1)
            .select(F.lit(table).alias("tabla"), F.lit(",".join(key)).alias("clave"),
                    value.alias("valor"), "filas"))


def key_uniqueness_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every key value occurring on more than one row, for each declared key."""
    parts = [duplicate_keys(read_table(spark, base_dir, t), t, k) for t, k in UNIQUE_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _orphans(refs: DataFrame, relation: str, key: Column, target: DataFrame,
             target_key: str, value: Column) -> DataFrame:
    lookup = bounded(target.select(F.col(target_key).alias("_k")).distinct())
    keyed = refs.select(key.alias("_ref"), value.alias("valor")).where(F.col("valor").isNotNull())
    missing = keyed.join(lookup, keyed["_ref"] == lookup["_k"], "left_anti")
    return (missing.groupBy("valor").agg(F.count(F.lit(1)).alias("filas"))
            .select(F.lit(relation).alias("relacion"), "valor", "filas"))


def orphan_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """References that point to no row of their lookup table, per relation and value."""
    records = _records(spark, base_dir)
    communes = read_table(spark, base_dir, "communes")
    code_text = F.trim(F.col("cod_comuna"))
    parts = [
        _orphans(records, "comuna", conform.parse_int(F.col("cod_comuna")), communes,
                 "codigo_comuna", code_text),
        _orphans(records, "diagnostico", conform.conform_code(F.col("diag1")),
                 read_table(spark, base_dir, "icd_codes"), "codigo_subcategoria",
                 conform.conform_code(F.col("diag1"))),
        _orphans(records, "lugar", F.col("lugar_defuncion"), read_table(spark, base_dir, "place_labels"),
                 "etiqueta", F.col("lugar_defuncion")),
        _orphans(read_table(spark, base_dir, "population_estimates"), "poblacion",
                 F.col("codigo_comuna"), communes, "codigo_comuna", F.col("codigo_comuna").cast("string")),
        _orphans(read_table(spark, base_dir, "vaccinations"), "vacunas",
                 F.col("codigo_comuna"), communes, "codigo_comuna", F.col("codigo_comuna").cast("string")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def domain_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values outside the warehouse enumerations, per source column."""
    rows = []
    for table in dict.fromkeys(t for t, _, _ in DOMAINS):
        checks = [(c, vals) for t, c, vals in DOMAINS if t == table]
        agg = read_table(spark, base_dir, table).agg(
            *[F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*vals)).alias(c) for c, vals in checks])
        rows.append(profiles.measures_to_rows(agg, [c for c, _ in checks], "columna", "violaciones")
                    .select(F.lit(table).alias("tabla"), "columna", "violaciones"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def bounds_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-null text values longer than their warehouse column, in characters."""
    rows = []
    for table in dict.fromkeys(t for t, _, _ in LENGTH_LIMITS):
        checks = [(c, n) for t, c, n in LENGTH_LIMITS if t == table]
        agg = read_table(spark, base_dir, table).agg(
            *[F.count_if(F.char_length(F.col(c)) > n).alias(c) for c, n in checks])
        limits = F.create_map(*[x for c, n in checks for x in (F.lit(c), F.lit(n))])
        rows.append(profiles.measures_to_rows(agg, [c for c, _ in checks], "columna", "violaciones")
                    .select(F.lit(table).alias("tabla"), "columna",
                            F.element_at(limits, F.col("columna")).cast("int").alias("limite"),
                            "violaciones"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def completeness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of lines with a non-empty value in each field claimed complete."""
    records = _records(spark, base_dir)
    agg = records.agg(F.count(F.lit(1)).alias("_total"),
                      *[F.count_if(F.col(c).isNotNull() & (F.trim(F.col(c)) != "")).alias(c)
                        for c in CLAIMED_COMPLETE])
    items = F.array(*[F.struct(F.lit(c).alias("columna"), F.col(c).alias("completos"),
                               F.col("_total").alias("total")) for c in CLAIMED_COMPLETE])
    return (agg.select(F.inline(items))
            .withColumn("share", F.col("completos") / F.col("total")))


def duplicate_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines delivered more than once with identical content.

    Lines are grouped by their delivery position and a hash of every
    column, so the shuffle carries three small columns instead of the
    whole line.
    """
    records = _records(spark, base_dir)
    return (records.groupBy("lote", "linea", profiles.row_hash(records).alias("_h"))
            .agg(F.min("record_id").alias("record_id"), F.count(F.lit(1)).alias("copias"))
            .where(F.col("copias") > 1)
            .select("record_id", "lote", "linea", "copias"))


def date_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose date of death is unreadable or disagrees with their year field."""
    records = _records(spark, base_dir)
    fecha = conform.parse_date(F.col("fecha_def"))
    anio = conform.parse_int(F.col("anio"))
    problem = (F.when(F.col("fecha_def").isNotNull() & fecha.isNull(), F.lit("fecha_ilegible"))
               .when(F.col("anio").isNotNull() & anio.isNull(), F.lit("anio_ilegible"))
               .when(fecha.isNotNull() & anio.isNotNull() & (anio != F.year(fecha)), F.lit("anio_distinto")))
    flagged = records.select("record_id", "lote", "linea", "anio", "fecha_def", problem.alias("problema"))
    return flagged.where(F.col("problema").isNotNull()).dropDuplicates(["lote", "linea"])


def commune_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commune codes written with two or more distinct names.

    Names are first counted per (code, name), so the second aggregate holds
    one row per spelling, however many lines a commune has.
    """
    records = _records(spark, base_dir)
    named = (records.select(conform.parse_int(F.col("cod_comuna")).alias("codigo_comuna"), "comuna")
             .where(F.col("codigo_comuna").isNotNull() & F.col("comuna").isNotNull()))
    spellings = named.groupBy("codigo_comuna", "comuna").agg(F.count(F.lit(1)).alias("n"))
    return (spellings.groupBy("codigo_comuna")
            .agg(F.count(F.lit(1)).cast("int").alias("n_variantes"),
                 F.sort_array(F.collect_list("comuna")).alias("variantes"),
                 F.sum("n").alias("lineas"))
            .where(F.col("n_variantes") >= 2))


def _nearest_rank(hist: DataFrame, group: str, value: str, percents: Sequence[int]) -> DataFrame:
    """Nearest-rank percentiles from a (group, value, n) histogram, exact integer test."""
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("_cum", F.sum("n").over(w)).withColumn(
        "_tot", F.sum("n").over(Window.partitionBy(group)))
    return cum.groupBy(group).agg(*[
        F.min(F.when(F.col("_cum") * 100 >= F.col("_tot") * p, F.col(value))).alias(f"p{p}")
        for p in percents])


def registration_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from death to first delivery per year of death: percentiles, max and late count."""
    records = _records(spark, base_dir)
    first = (records.groupBy("record_id")
             .agg(F.min(F.struct("recibido_en", "lote", "linea", "fecha_def")).alias("_v"))
             .select(F.col("_v.recibido_en").alias("recibido_en"),
                     conform.parse_date(F.col("_v.fecha_def")).alias("fecha"))
             .where(F.col("fecha").isNotNull()))
    delays = first.select(F.year("fecha").alias("anio"),
                          F.datediff(conform.utc_date(F.col("recibido_en")), F.col("fecha")).alias("retraso"))
    hist = delays.groupBy("anio", "retraso").agg(F.count(F.lit(1)).alias("n"))
    pct = _nearest_rank(hist, "anio", "retraso", (50, 90, 99))
    summary = hist.groupBy("anio").agg(
        F.sum("n").alias("registros"), F.max("retraso").alias("maximo"),
        F.sum(F.when(F.col("retraso") > LATE_AFTER_DAYS, F.col("n")).otherwise(0)).alias("tardios"))
    return summary.join(pct, "anio").select(
        F.col("anio").cast("int"), "registros", F.col("p50").cast("int"), F.col("p90").cast("int"),
        F.col("p99").cast("int"), F.col("maximo").cast("int"), F.col("tardios").cast("bigint"))


def late_registration_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines arriving over 60 days after the death, per arrival month and year of death."""
    records = with_cohort_flag(_records(spark, base_dir))
    fecha = conform.parse_date(F.col("fecha_def"))
    arrival = conform.utc_date(F.col("recibido_en"))
    late = (records.select(fecha.alias("fecha"), arrival.alias("llegada_d"), "en_cohorte")
            .where(F.col("fecha").isNotNull()
                   & (F.datediff(F.col("llegada_d"), F.col("fecha")) > LATE_AFTER_DAYS)))
    return (late.groupBy(F.date_format("llegada_d", "yyyy-MM").alias("llegada"),
                         F.year("fecha").alias("anio_defuncion"))
            .agg(F.count(F.lit(1)).alias("lineas"), F.count_if("en_cohorte").alias("en_cohorte")))


def delivery_volume_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery batch: lines, replayed lines, records, new records and revisions."""
    records = _records(spark, base_dir)
    lines = (records.groupBy("lote", "linea", profiles.row_hash(records).alias("_h"))
             .agg(F.count(F.lit(1)).alias("c")))
    volume = lines.groupBy("lote").agg(F.sum("c").alias("lineas"),
                                       F.sum(F.col("c") - 1).alias("repetidas"))
    per_record = records.select("lote", "record_id").distinct().groupBy("lote").agg(
        F.count(F.lit(1)).alias("registros"))
    firsts = (records.groupBy("record_id").agg(F.min(F.struct("recibido_en", "lote", "linea")).alias("_v"))
              .groupBy(F.col("_v.lote").alias("lote")).agg(F.count(F.lit(1)).alias("nuevos")))
    return (volume.join(per_record, "lote").join(firsts, "lote", "left")
            .select("lote", "lineas", "repetidas", "registros",
                    F.coalesce("nuevos", F.lit(0)).cast("bigint").alias("nuevos"))
            .withColumn("revisiones", F.col("registros") - F.col("nuevos")))


def revision_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per text field, records whose current version differs from their first one.

    One aggregate per record gives the first line, the current line and
    whether more than one batch delivered it.  The lines are shuffled before they are
    aggregated: most records have one line, which would travel twice, as first and current.
    """
    records = _records(spark, base_dir).repartition("record_id")
    order = ["recibido_en", "lote", "linea"]
    body = F.struct(*order, *REGISTER_TEXT_COLUMNS)
    versions = (records.groupBy("record_id")
                .agg(F.min(body).alias("_first"), F.max(body).alias("_cur"),
                     (F.min("lote") != F.max("lote")).alias("_revised"))
                .where("_revised"))
    agg = versions.agg(*[F.count_if(~F.col(f"_first.{c}").eqNullSafe(F.col(f"_cur.{c}"))).alias(c)
                         for c in REGISTER_TEXT_COLUMNS])
    return profiles.measures_to_rows(agg, REGISTER_TEXT_COLUMNS, "campo", "registros")


def record_revision_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current register: one latest line per record."""
    return current_register(_records(spark, base_dir))
