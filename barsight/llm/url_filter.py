"""Allow or block urls: by rules where one fits, else by a model of their characters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What stands after the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")


def url_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, or null.

    A rule is (verdict, host and path), like ``("block", "example.com/en/")``.  It
    fits its host and all subdomains where the path starts with the rule's.
    """
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def learn_urls(labelled: DataFrame, features: int = 1 << 14) -> PipelineModel | None:
    """Logistic regression on hashed three-character stretches of host and path.

    ``labelled`` is a small table of ``url`` and ``verdict`` (allow or block), which is
    read several times.  Without rows of both verdicts there is nothing to learn, and
    the result is None.
    """
    if labelled.select("verdict").distinct().count() < 2:
        return None
    steps = [
        NGram(n=3, inputCol="__characters", outputCol="__grams"),
        HashingTF(numFeatures=features, binary=True, inputCol="__grams", outputCol="__features"),
        LogisticRegression(maxIter=25, regParam=0.001, featuresCol="__features", labelCol="__label", predictionCol="__block", probabilityCol="__probability", rawPredictionCol="__margin"),
    ]
    rows = labelled.select(_characters(url_host(F.col("url")), url_path(F.col("url"))).alias("__characters"), (F.col("verdict") == "block").cast("double").alias("__label"))
    return Pipeline(stages=steps).fit(rows)


def _characters(host: Column, path: Column) -> Column:
    return F.split(F.concat(F.lit("^"), host, path, F.lit("$")), "")


def filter_urls(urls: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame, url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row.

    The longest fitting rule decides, else the model learned from ``labelled``
    does; if that has nothing to learn from, the url is allowed.  Null urls and
    urls without ``://`` have an empty host and path and are judged by the model.
    Columns that have the new names already give way.
    """
    model = learn_urls(labelled)
    kept = [name for name in urls.columns if name not in ("host", "path", "rule", "verdict")]
    found = urls.select(*kept, url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    found = found.withColumn("__rule", url_rule(F.col("host"), F.col("path"), rules))
    guess = F.lit("allow")
    if model is not None:
        found = model.transform(found.withColumn("__characters", _characters(F.col("host"), F.col("path"))))
        guess = F.when(F.col("__block") == 1, "block").otherwise("allow")
    return found.select(*kept, "host", "path", F.col("__rule.rule").alias("rule"), F.coalesce("__rule.verdict", guess).alias("verdict"))
