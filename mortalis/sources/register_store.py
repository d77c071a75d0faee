"""The current register kept as a stored table, one row per record.

Deliveries are upserted: a record not seen before is inserted; a stored
version is replaced only by a later one (greater ``recibido_en``, then
``lote``, then ``linea``).  Because the stored row is always the greatest
version seen, merging is order-independent and re-applying a delivery
changes nothing.

A delivery is written beside what is stored: of its lines, only those that are
new or later than the stored version are appended, each with the number of the
load that holds the version it replaces, and reading leaves replaced versions
out.  To find them, a merge reads the keys of the stored lines, never their
text.  The table is partitioned into hash buckets of ``record_id``, and only the
buckets that a delivery's records fall in are looked at.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mortalis.operators.lookup import bounded
from mortalis.operators.register import DELIVERY_ORDER, current_register
from mortalis.sources.tables import REGISTER_SCHEMA, REGISTER_TEXT_COLUMNS

BUCKETS = 64
# Replaced versions are a record id and a load number each, so more of them than of a
# lookup's rows can be sent to every task; beyond that, reading joins them by shuffle.
REPLACED_MAX_ROWS = 2_000_000

COLUMNS = REGISTER_SCHEMA.fieldNames()
STORED_SCHEMA = T.StructType([*REGISTER_SCHEMA.fields, T.StructField("carga", T.IntegerType()),
                              T.StructField("reemplaza", T.IntegerType()), T.StructField("cubeta", T.IntegerType())])


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("record_id")), F.lit(buckets)).cast("int")


class CurrentRegister:
    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark = spark
        self.path = path
        self.buckets = buckets

    def _stored(self) -> DataFrame:
        """Every stored version with its load and the load it replaces a version of."""
        try:
            return self.spark.read.schema(STORED_SCHEMA).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], STORED_SCHEMA)

    def read(self) -> DataFrame:
        stored = self._stored()
        replaced = (stored.where("reemplaza IS NOT NULL")
                    .select(F.col("record_id").alias("_id"), F.col("reemplaza").alias("_carga")))
        same = F.col("record_id").eqNullSafe(F.col("_id")) & (F.col("carga") == F.col("_carga"))
        return stored.join(bounded(replaced, REPLACED_MAX_ROWS), same, "left_anti").select(*COLUMNS)

    def merge(self, delivery: DataFrame) -> None:
        """Upserts a delivery of register lines."""
        lines = delivery.select(*COLUMNS).withColumn("cubeta", _bucket(self.buckets))
        touched = [r[0] for r in lines.select("cubeta").distinct().collect()]  # at most `buckets` values
        if not touched:
            return
        stored = self._stored()
        load = (stored.agg(F.max("carga")).first()[0] or 0) + 1
        keys = ("cubeta", "record_id", *DELIVERY_ORDER)
        both = (stored.where(F.col("cubeta").isin(touched)).select(*keys, "carga")
                .unionByName(lines.select(*keys, F.struct(*REGISTER_TEXT_COLUMNS).alias("_linea")), allowMissingColumns=True)
                .repartition("cubeta"))
        # A stored version comes before an equal line.  The last load that holds the record
        # holds its current version.
        order = (*DELIVERY_ORDER, "carga")
        versions = (Window.partitionBy("cubeta", "record_id").orderBy(*[F.col(c).desc() for c in order])
                    .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        newest = current_register(both.withColumn("reemplaza", F.max("carga").over(versions)), order=order,
                                  clusters=("cubeta",))
        (newest.where("_linea IS NOT NULL")
         .select("record_id", *DELIVERY_ORDER, "_linea.*", F.lit(load).alias("carga"), "reemplaza", "cubeta")
         .write.mode("append").partitionBy("cubeta").parquet(self.path))
