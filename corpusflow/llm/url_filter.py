"""URL filter: host and path rules, and a logistic regression for the URLs no rule covers.

The regression sees hashed character n-grams of host and path and is trained on a small table of
labelled URLs.  Rules and model are applied row by row inside the scan, without a shuffle.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAMS = (3, 4, 5)
FEATURES = 1 << 15
TRAINING_ROWS = 100_000
_PARTS = r"^[\s\S]*?://([^/?#]*)([^?#]*)"

Rule = tuple[str, str, str]  # verdict, host, path


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, else null.

    A rule fits its host and every subdomain, for paths that start with the rule's path.
    """
    fits = [
        F.when(((host == name) | host.endswith("." + name)) & path.startswith(start), F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, name, start in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _grams(host: Column, path: Column) -> Column:
    text = F.concat(F.lit("^"), host, F.lit("|"), F.lower(path), F.lit("$"))
    cut = lambda n: F.when(F.length(text) >= n, F.transform(F.sequence(F.lit(1), F.length(text) - (n - 1)), lambda i: F.substring(text, i, F.lit(n)))).otherwise(F.array().cast("array<string>"))
    return F.concat(*[cut(n) for n in GRAMS])


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """Logistic regression from ``labelled(url, blocked)``, on at most TRAINING_ROWS rows."""
    rows = labelled.where("url is not null and blocked is not null").limit(TRAINING_ROWS)
    rows = rows.select(_grams(url_host(F.col("url")), url_path(F.col("url"))).alias("grams"), F.col("blocked").cast("double").alias("label"))
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    return Pipeline(stages=[hashing, LogisticRegression(regParam=0.01, maxIter=50)]).fit(rows)


def judged_urls(pages: DataFrame, rules: list[Rule], model: PipelineModel) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    Null URLs and those without ``://`` have an empty host and path, which the model judges like any
    other.  Repeated rows get equal results.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parts = parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("grams", _grams(F.col("host"), F.col("path")))
    guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return model.transform(parts).select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", guess).alias("verdict"))
