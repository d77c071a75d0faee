"""URL filters: fixed rules first, a small trained classifier for all other addresses."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mortalis.llm.corpus import lower_ascii

FEATURES = 4096
MAX_LABELLED = 20_000


class Rule(NamedTuple):
    """Holds for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


def with_host_and_path(urls: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host`` (A to Z in lower case) and ``path``, both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    return urls.withColumns({"host": lower_ascii(F.regexp_extract(rest, "^[^/?#]*", 0)),
                             "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def matching_rule(rules=RULES) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of its verdict and
    its text; null where none fits."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) \
            & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"),
                                      F.lit(rule.host + rule.path).alias("rule"))).otherwise(found)
    return found


def _grams(kind: str, size: int = 3) -> Column:
    """Character sequences of the host or path, with its ends marked."""
    text = F.concat(F.lit("^"), F.col(kind), F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(text) - (size - 1), F.lit(1))),
                       lambda i: F.concat(F.lit(kind[0]), F.substring(text, i, F.lit(size))))


def train(labelled: DataFrame, features: int = FEATURES, max_labelled: int = MAX_LABELLED) -> PipelineModel | None:
    """Logistic regression on hashed character sequences of host and path.

    ``labelled`` has ``host``, ``path`` and ``verdict`` (allow or block); at most
    ``max_labelled`` of its different rows, spread evenly by a hash, are used.  None if it is empty.
    """
    sample = (labelled.select("host", "path", (F.col("verdict") == "block").cast("double").alias("label"))
              .distinct().orderBy(F.xxhash64("host", "path"), "host", "path").limit(max_labelled)
              .withColumn("grams", F.concat(_grams("host"), _grams("path"))).cache())
    try:
        if sample.isEmpty():
            return None
        steps = [HashingTF(inputCol="grams", outputCol="features", numFeatures=features),
                 LogisticRegression(maxIter=30, regParam=0.001)]
        return Pipeline(stages=steps).fit(sample)
    finally:
        sample.unpersist()


def judge(pages: DataFrame, rules=RULES, page_id: str = "page_id", url: str = "url",
          labelled: DataFrame | None = None) -> DataFrame:
    """Allows or blocks every address.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null where none fits) and
    ``verdict``.  A page without a fitting rule gets the verdict of a classifier trained
    on ``labelled`` (columns url and verdict) or, by default, on the addresses that the
    rules decide.  With nothing to learn from, such pages are allowed.  A null address
    has an empty host and path; repeated rows are judged alike; an empty table gives no
    rows; further columns are ignored.
    """
    rows = with_host_and_path(pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url")))
    rows = rows.withColumn("found", matching_rule(rules)).select("page_id", "host", "path", "found.*") \
        if rules else rows.select("page_id", "host", "path", F.lit(None).cast("string").alias("verdict"),
                                  F.lit(None).cast("string").alias("rule"))
    known = rows.where("rule IS NOT NULL") if labelled is None else with_host_and_path(labelled)
    model = train(known)
    if model is None:
        return rows.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    scored = model.transform(rows.withColumn("grams", F.concat(_grams("host"), _grams("path"))))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's address with the rule that fits it and the verdict."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet"))
