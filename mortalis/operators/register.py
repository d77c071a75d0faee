"""Register-level operators: cohort extraction, current versions and typing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mortalis.functions import conform
from mortalis.functions.cohort import COVID_KEYWORDS, cohort_condition
from mortalis.operators.lookup import bounded

DELIVERY_ORDER: tuple[str, ...] = ("recibido_en", "lote", "linea")


def extract_cohort(records: DataFrame, keywords: Sequence[str] = COVID_KEYWORDS,
                   literal: bool = False) -> DataFrame:
    """Lines whose cause columns mention a keyword, with all their columns.

    A narrow filter on the scan: no shuffle, every line (repeats included)
    is kept or dropped on its own.
    """
    return records.where(cohort_condition(records.columns, keywords, literal))


def with_cohort_flag(records: DataFrame, name: str = "en_cohorte",
                     keywords: Sequence[str] = COVID_KEYWORDS) -> DataFrame:
    """Adds a boolean column telling whether the line is in the cohort."""
    return records.withColumn(name, cohort_condition(records.columns, keywords))


def _pick_one(records: DataFrame, key: str, order: Sequence[Column], clusters: Sequence[str] = ()) -> DataFrame:
    w = Window.partitionBy(*clusters, key).orderBy(*order)
    return (records.withColumn("_pick", F.row_number().over(w))
            .where(F.col("_pick") == 1).drop("_pick"))


def current_register(records: DataFrame, key: str = "record_id",
                     order: Sequence[str] = DELIVERY_ORDER, clusters: Sequence[str] = ()) -> DataFrame:
    """One current line per record: greatest ``recibido_en``, then ``lote``, then ``linea``.

    One shuffle on the record id, then a per-record pick; Spark plans the
    ``row_number() = 1`` filter as a group limit, so each task keeps one
    line per record as it sorts.  Exact repeats tie on every ordering
    column and are identical, so whichever is kept is the same line.
    ``clusters`` are columns determined by the key (such as a hash bucket of
    it) that the frame is already partitioned by; the pick then reuses that
    partitioning instead of shuffling again.
    """
    return _pick_one(records, key, [F.col(c).desc() for c in order], clusters)


def current_cohort(records: DataFrame, keywords: Sequence[str] = COVID_KEYWORDS,
                   ids: DataFrame | None = None) -> DataFrame:
    """The current lines that are in the cohort: ``extract_cohort(current_register(records))``.

    The search runs before the shuffle.  A line outside the cohort can only take the place
    of an earlier version, so it travels with its record id and delivery columns alone.
    With ``ids`` (distinct ``record_id`` values) only those records are merged.
    """
    line = F.when(cohort_condition(records.columns, keywords), F.struct(*records.columns))
    versions = records.select("record_id", *DELIVERY_ORDER, line.alias("_linea"))
    if ids is not None:
        # Not a semi-join: that would run before the search, on whole lines.
        versions = versions.join(ids, "record_id")
    return current_register(versions).where(F.col("_linea").isNotNull()).select("_linea.*")


def first_register(records: DataFrame, key: str = "record_id",
                   order: Sequence[str] = DELIVERY_ORDER) -> DataFrame:
    """One first line per record: smallest ``recibido_en``, then ``lote``, then ``linea``."""
    return _pick_one(records, key, [F.col(c).asc() for c in order])


def type_register(records: DataFrame, place_labels: DataFrame,
                  keep: Sequence[str] = ("record_id", "lote", "linea", "recibido_en")) -> DataFrame:
    """Typed, conformed fields of every line; see ``mortalis.functions.conform``.

    The place label lookup is joined exactly (no trimming) and broadcast
    after its size is checked.
    """
    labels = bounded(place_labels.select(F.col("etiqueta").alias("_etiqueta"),
                                         F.col("tipo_lugar").alias("_tipo")).dropDuplicates(["_etiqueta"]))
    joined = records.join(labels, records["lugar_defuncion"] == labels["_etiqueta"], "left")
    code = conform.conform_code(F.col("diag1"))
    extra = [c for c in records.columns if c not in keep and c not in _RAW_INPUTS]
    return joined.select(
        *[F.col(c) for c in keep],
        conform.parse_int(F.col("anio")).alias("anio"),
        conform.parse_date(F.col("fecha_def")).alias("fecha"),
        conform.conform_sex(F.col("sexo_nombre")).alias("sexo"),
        conform.age_in_years(F.col("edad_tipo"), F.col("edad_cant")).alias("edad"),
        conform.parse_int(F.col("cod_comuna")).alias("codigo_comuna"),
        code.alias("codigo_diag"),
        conform.case_type(code).alias("tipo_covid"),
        conform.place_type(F.col("lugar_defuncion"), F.col("_tipo")).alias("tipo_lugar"),
        *[F.col(c) for c in extra],
    )


_RAW_INPUTS = {"anio", "fecha_def", "sexo_nombre", "edad_tipo", "edad_cant", "cod_comuna",
               "comuna", "nombre_region", "diag1", "capitulo_diag1", "glosa_capitulo_diag1",
               "glosa_grupo_diag1", "glosa_categoria_diag1", "glosa_subcategoria_diag1", "diag2",
               "capitulo_diag2", "glosa_categoria_diag2", "glosa_subcategoria_diag2",
               "lugar_defuncion", "_etiqueta", "_tipo"}


def union_extracts(extracts: Sequence[DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """Concatenates extracts by column name, keeping repeats; missing columns are null."""
    if not extracts:
        raise ValueError("no extract to combine")
    out = extracts[0]
    for e in extracts[1:]:
        out = out.unionByName(e, allowMissingColumns=True)
    return out.select(*columns) if columns else out
