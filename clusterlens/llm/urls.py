"""URL filters: an allow and block list, and a classifier for the URLs it leaves open.

The classifier is a logistic regression on hashed character n-grams of host
and path, fitted with Spark's ML library on a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlens.llm.common import lower_ascii, stored


class Rule(NamedTuple):
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


#: Scheme, then host up to a slash, question mark or hash, then path up to a question mark or hash.
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The host with A-Z lower-cased; empty for null or where ``://`` is missing."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, URL_PARTS, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty for null or where ``://`` is missing."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null.

    Of rules equally long the one with the longer host counts.
    """
    longest_first = sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host)), reverse=True)
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in longest_first
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def char_ngrams(text: Column, mark: str, n: int) -> Column:
    """All ``n``-character pieces of ``text``, each prefixed with ``mark``; the whole text if it is shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - (n - 1), F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(mark), text.substr(i, F.lit(n))))


def url_features(urls: DataFrame, n: int, buckets: int) -> DataFrame:
    """``urls`` (``host``, ``path``) with hashed n-grams of both parts as ``features``."""
    # The ends of a host are marked, so that a domain ending differs from the same letters inside a name.
    host, path = F.concat(F.lit("^"), "host", F.lit("$")), F.concat(F.lit("^"), "path", F.lit("$"))
    grams = urls.withColumn("grams", F.concat(char_ngrams(host, "h:", n), char_ngrams(path, "p:", n)))
    return HashingTF(numFeatures=buckets, binary=True, inputCol="grams", outputCol="features").transform(grams).drop("grams")


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    labelled: DataFrame | None = None,
    max_labelled: int = 5000,
    n: int = 4,
    buckets: int = 1 << 14,
) -> DataFrame:
    """A verdict, allow or block, for every row of ``pages`` (``page_id``, ``url``).

    The longest fitting rule decides. Where none fits, the classifier does; it
    learns from ``labelled`` (``url``, ``verdict``) or, without such a table,
    from pages that the rules decide. Either way it fits on at most
    ``max_labelled`` rows, taken in order of a hash of the URL. With labels of
    one kind only, that verdict holds for all open URLs; with none, they are
    allowed. Other columns of ``pages`` are ignored.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and
    ``block_score``, the classifier's probability that the URL is to be blocked.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parts = parts.withColumn("match", matching_rule(rules, F.col("host"), F.col("path")))
    if labelled is None:
        known = parts.where(F.col("match").isNotNull()).select("host", "path", "match.verdict")
    else:
        known = labelled.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "verdict")
    sample = stored(
        known.where(F.col("verdict").isin("allow", "block"))
        .dropDuplicates(["host", "path"])
        .orderBy(F.xxhash64("host", "path"), "host", "path")
        .limit(max_labelled),
        "labelled_urls",
    )
    kinds = {r.verdict for r in sample.select("verdict").distinct().collect()}
    if len(kinds) == 2:
        training = url_features(sample, n, buckets).select("features", (F.col("verdict") == "block").cast("double").alias("label"))
        model = LogisticRegression(regParam=0.001, maxIter=30).fit(training)
        scored = model.transform(url_features(parts, n, buckets))
        scored = scored.withColumn("block_score", vector_to_array("probability")[1])
    else:
        scored = parts.withColumn("block_score", F.lit(1.0 if kinds == {"block"} else 0.0))
    judged = F.when(F.col("block_score") >= 0.5, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", judged).alias("verdict"),
        "block_score",
    )
