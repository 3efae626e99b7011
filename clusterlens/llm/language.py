"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model. A text goes to the language
with the lowest cross-entropy per character; texts that fit none of them as
well as known text does are marked as rejected.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlens.llm.common import stored
from clusterlens.llm.ngrams import fit_models

ORDER = 4
#: Characters of the pieces in which training text is drawn.
PIECE_CHARS = 2000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter; a blank for anything but letters."""
    chars = map(chr, range(0x110000))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in chars], np.uint32)


def letters_only(codes: np.ndarray) -> np.ndarray:
    return _letters()[codes]


def identify_language(
    docs: DataFrame, labelled: DataFrame, training_chars: int = 8_000_000, sharpness: float = 20.0, accepted: float = 0.999
) -> DataFrame:
    """The language of every row of ``docs`` (``doc_id``, ``text``).

    ``labelled`` (``text``, ``lang``) is what the models learn from; rows
    without a language are skipped. Of each language, pieces of texts drawn at
    random are used, about ``training_chars`` characters in all, however long or
    often copied its texts are. Scores come from whole texts only. Other columns
    of ``docs`` are ignored.

    Returns ``doc_id``; ``lang_pred``, ``und`` for texts that are null or have
    no letter, and for all texts if there was nothing to learn from; ``score``,
    the share of the chosen language when each language weighs
    exp(-``sharpness`` x cross-entropy), 0 for ``und``; ``cross_entropy``; and
    ``rejected``: whether the text fits its language worse than all but
    1 - ``accepted`` of the training texts of over 200 characters fit theirs.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = known.groupBy("lang").agg(F.sum(F.char_length("text")).alias("chars"))
    rates = {r["lang"]: training_chars / max(r["chars"], 1) for r in sizes.collect()}
    if not rates:
        return docs.select(
            "doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
            F.lit(None).cast("double").alias("cross_entropy"), F.lit(True).alias("rejected"),
        )
    share = F.element_at(F.create_map(*(F.lit(x) for pair in rates.items() for x in pair)), F.col("lang"))
    pieces = F.sequence(F.lit(0), F.floor(F.greatest(F.char_length("text") - 1, F.lit(0)) / PIECE_CHARS).cast("int"))
    rows = known.select("lang", "text", share.alias("share"), F.monotonically_increasing_id().alias("row"))

    def drawn(piece: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64("row", piece), 11) / F.lit(float(2**53)) < F.col("share")

    sample = rows.select("lang", "text", F.explode(F.filter(pieces, drawn)).alias("piece"))
    sample = sample.select(F.col("lang").alias("model"), F.substring("text", F.col("piece") * PIECE_CHARS + 1, F.lit(PIECE_CHARS)).alias("text"))
    sample = stored(sample, "language_sample")
    models = fit_models(sample, ORDER, letters_only, modified=False)
    lowest = F.array_min("entropy")
    share = 1 / F.aggregate("entropy", F.lit(0.0), lambda total, e: total + F.exp(sharpness * (lowest - e)))
    best = F.element_at(F.array(*map(F.lit, models.names)), F.array_position("entropy", lowest).cast("int"))

    fits = models.with_entropy(sample.where(F.char_length("text") > 200)).select("model", lowest.alias("lowest"))
    limits = {
        r["model"]: r["most"]
        for r in fits.groupBy("model").agg(F.percentile_approx("lowest", accepted, 10_000).alias("most")).collect()
    }
    limit = F.element_at(F.create_map(*(F.lit(x) for name in models.names for x in (name, limits.get(name, 1e9)))), F.col("lang_pred"))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = models.with_entropy(docs.select("doc_id", "text")).select(
        "doc_id", F.when(letters, best).otherwise("und").alias("lang_pred"), F.when(letters, share).otherwise(0.0).alias("score"),
        F.when(letters, lowest).alias("cross_entropy"),
    )
    return found.withColumn("rejected", F.coalesce(F.col("cross_entropy") > limit, F.lit(True)))
