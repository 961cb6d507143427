"""Allowing and blocking pages by their urls: rules first, then a trained classifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """What is between the first ``://`` and the next ``/``, ``?`` or ``#``, with A to Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null.

    A rule is a host with the start of a path, like ``example.com/en/``, and
    fits that host and all its subdomains. Of equally long rules the first wins.
    """
    fitting = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def _ngrams(text: Column, mark: str, sizes: Sequence[int]) -> Column:
    """All runs of ``sizes`` characters of text between ends, each after ``mark``."""
    characters = F.regexp_extract_all(F.concat(F.lit("^"), text, F.lit("$")), F.lit("(?s)."), F.lit(0))
    runs, found = F.transform(characters, lambda c: F.concat(F.lit(mark), c)), []
    for n in range(1, max(sizes)):
        # Whole arrays side by side: work stays in proportion to the length of a url.
        later = F.slice(characters, n + 1, F.greatest(F.size(characters) - n, F.lit(0)))
        runs = F.zip_with(runs, later, lambda run, c: F.concat(run, c))
        if n + 1 in sizes:
            found.append(F.array_compact(runs))
    return F.flatten(F.array(*found))


def with_ngrams(urls: DataFrame, sizes: Sequence[int] = (3, 4)) -> DataFrame:
    """Add ``ngrams``, the character n-grams of host and path, told apart by a mark."""
    return urls.withColumn(
        "ngrams", F.concat(_ngrams(F.col("host"), "h", sizes), _ngrams(F.col("path"), "p", sizes))
    )


def train_url_classifier(labelled: DataFrame, buckets: int = 2**14) -> PipelineModel:
    """Fit a logistic regression on the hashed n-grams of ``labelled`` (host, path, label 0 or 1).

    The table is small: a few thousand urls are enough.
    """
    stages = [
        HashingTF(inputCol="ngrams", outputCol="features", numFeatures=buckets, binary=True),
        LogisticRegression(maxIter=30, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(with_ngrams(labelled))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame) -> DataFrame:
    """Give every page the verdict ``allow`` or ``block`` by its url.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored. Repeated
    rows are judged alike, and urls of any length in full. ``rules``
    are pairs (verdict, rule), see :func:`matching_rule`. Where none fits, a
    classifier trained on ``labelled`` (host, path, label; 1: block) decides.
    If those have one label only, it is every page's.

    Returns page_id, host, path, rule (null where none fits), verdict and
    block_score, the classifier's probability of ``block``. A null url, or one
    without ``://``, has an empty host and path and is left to the classifier.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("fitting", matching_rule(F.col("host"), F.col("path"), rules))
    seen = [r.label for r in labelled.select(F.col("label").cast("int").alias("label")).distinct().collect()]
    if len(seen) == 2:
        model = train_url_classifier(labelled)
        judged = model.transform(with_ngrams(judged))
        score = vector_to_array("probability")[1]
    else:
        score = F.lit(float(sum(seen)))
    return judged.withColumn("block_score", score).select(
        "page_id",
        "host",
        "path",
        F.col("fitting.rule").alias("rule"),
        F.coalesce("fitting.verdict", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")).alias("verdict"),
        "block_score",
    )


def labelled_urls(spark: SparkSession, allowed: Sequence[str], blocked: Sequence[str]) -> DataFrame:
    """A labelled table for :func:`filter_urls` from lists of urls."""
    urls = [(url, 0.0) for url in allowed] + [(url, 1.0) for url in blocked]
    url = F.col("url")
    return spark.createDataFrame(urls, "url string, label double").select(
        url_host(url).alias("host"), url_path(url).alias("path"), "label"
    )
