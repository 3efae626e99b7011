"""Quality filter: how well a character language model of trusted text predicts a document."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlens.llm.common import stored
from clusterlens.llm.ngrams import NgramModels, fit_models

ORDER = 4
#: Fewer trusted texts than this say too little about what is usual in a language.
FEW = 20


def digits_alike(codes: np.ndarray) -> np.ndarray:
    """Digits become 0: figures say little about quality."""
    return np.where((codes >= 48) & (codes <= 57), np.uint32(48), codes)


def _half(text: str = "text") -> Column:
    """Which half of the trusted texts a text belongs to, or would belong to."""
    return F.pmod(F.xxhash64(text), F.lit(2)).cast("int")


def _with_perplexity(rows: DataFrame, models: NgramModels) -> DataFrame:
    """``rows`` (``text`` and others) with the ``perplexity`` per character, null for empty and null texts.

    There is a model of each half of the trusted texts, and a text is scored by
    the half it isn't in. So no text is judged by a model that learned from it,
    and trusted texts score like new ones of the same kind.
    """
    # With a single trusted text there is one model only.
    other = F.least(1 - _half(), F.lit(len(models.names) - 1))
    return models.with_entropy(rows).withColumn("perplexity", F.when(F.length("text") > 0, F.exp(F.get("entropy", other))))


def _judged(docs: DataFrame, trusted: DataFrame, columns: Sequence[str], quantile: float, tolerance: float) -> DataFrame:
    """``columns`` of each document as struct ``doc``, with ``perplexity``, ``most`` and ``kept``."""
    boxed = F.struct(*columns).alias("doc")
    known = trusted.where(F.length("text") > 0).select("lang", "text")
    models = fit_models(known.select(_half().cast("string").alias("model"), "text"), ORDER, digits_alike, modified=True)
    if not models.names:
        nothing = F.lit(None).cast("double")
        return docs.select(boxed, nothing.alias("perplexity"), nothing.alias("most"), F.lit(False).alias("kept"))
    sound = stored(_with_perplexity(known, models).select("lang", "perplexity"), "trusted_perplexity")
    limit = F.percentile_approx("perplexity", quantile, 10_000) * tolerance
    limits = sound.groupBy(F.col("lang").alias("of")).agg(limit.alias("own"), F.count("*").alias("n"))
    most = F.when(F.col("n") >= FEW, F.col("own")).otherwise(F.greatest("own", "overall"))
    return (
        _with_perplexity(docs.select(boxed, "text"), models).select("doc", "perplexity")
        .join(F.broadcast(limits), F.col("doc.lang").eqNullSafe(F.col("of")), "left")
        .crossJoin(F.broadcast(sound.agg(limit.alias("overall"))))
        .select("doc", "perplexity", most.alias("most"))
        .withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("most"), F.lit(False)))
    )


def judge_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, tolerance: float = 1.05) -> DataFrame:
    """Which rows of ``docs`` (``doc_id``, ``text``, ``lang``) read like the texts in ``trusted`` (``text``, ``lang``).

    A document is kept if its perplexity is at most ``tolerance`` times the
    ``quantile`` of all trusted texts of its language; the margin covers what a
    quantile of few texts leaves out. Languages with fewer than
    ``FEW`` trusted texts, and documents without a language, may also reach the
    limit of all trusted texts together. Documents without text are not kept;
    nor is any document if nothing is trusted.

    Returns struct ``doc`` with ``doc_id`` and ``lang``, ``perplexity``,
    ``most``, the limit of the document's language, and ``kept``.
    """
    return _judged(docs, trusted, ["doc_id", "lang"], quantile, tolerance)


def good_documents(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, tolerance: float = 1.05) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    return _judged(docs, trusted, docs.columns, quantile, tolerance).where("kept").select("doc.*")
