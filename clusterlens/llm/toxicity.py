"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
A window of text that compresses better with the toxic dictionary reads like
toxic text. Both dictionaries begin with the same common text, so that windows
of plain language compress alike; what differs is what each kind of text says
much more often than the other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlens.llm.common import stored

#: Bytes in a window, and from one window's start to the next's.
WINDOW, STRIDE = 48, 36
#: Bytes of a dictionary taken by common text and by text of its own kind.
COMMON, OWN = 3000, 2048
#: Shortest passage that can be typical of one kind of text.
GRAM = 5
#: Saved bytes from which a window counts; the share of windows above each is a feature.
GAINS = (1, 2, 3, 5)
FEATURES = ("most", "mean", *(f"over{g}" for g in GAINS))


def _once(texts: list[bytes]) -> list[bytes]:
    """One text of each group of near copies: those share their smallest passage."""
    return list({min((t[i : i + 24] for i in range(max(1, len(t) - 23))), default=b""): t for t in texts}.values())


def _documents_with(texts: list[bytes]) -> Counter[bytes]:
    """In how many texts each passage of ``GRAM`` bytes occurs."""
    found: Counter[bytes] = Counter()
    for t in texts:
        found.update({t[i : i + GRAM] for i in range(len(t) - GRAM + 1)})
    return found


def _typical(texts: list[bytes], own: Counter[bytes], n_own: int, other: Counter[bytes], n_other: int) -> list[bytes]:
    """Passages of ``texts`` that are far more frequent there: in a five times larger share of texts, by five standard errors."""

    def is_typical(gram: bytes, n: int) -> bool:
        here, there = n / n_own, (other[gram] + 0.5) / n_other
        both = (n + other[gram]) / (n_own + n_other)
        return here > 5 * there and here - there > 5 * (both * (1 - both) * (1 / n_own + 1 / n_other)) ** 0.5

    grams = {g for g, n in own.items() if n > 4 and is_typical(g, n)}
    passages = []
    for t in texts:
        end = -1
        for i in range(len(t) - GRAM + 1):
            if t[i : i + GRAM] in grams:
                if i <= end:
                    passages[-1] += t[end : i + GRAM]
                else:
                    passages.append(t[i : i + GRAM])
                end = i + GRAM
    return passages


def _trained(samples: list[bytes], size: int) -> bytes:
    """A dictionary's text of at most ``size`` bytes; of few samples, the most frequent ones."""
    try:
        return zstandard.train_dictionary(size, samples, k=16, d=6).as_bytes()[-size:]
    except zstandard.ZstdError:
        return b" ".join(p for p, _ in reversed(Counter(samples).most_common(size // 8)))[-size:]


def train_dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> tuple[bytes, bytes]:
    """The dictionaries of toxic and of ordinary text."""
    toxic, ordinary = _once(toxic), _once(ordinary)
    common = _trained([t[i : i + 256] for t in ordinary for i in range(0, len(t), 256)], COMMON)
    counts = _documents_with(toxic), _documents_with(ordinary)
    sizes = max(len(toxic), 1), max(len(ordinary), 1)
    own = _typical(toxic, counts[0], sizes[0], counts[1], sizes[1])
    other = _typical(ordinary, counts[1], sizes[1], counts[0], sizes[0])
    return common + _trained(own, OWN), common + _trained(other, OWN)


class Gains:
    """How much better each window of a text compresses with the toxic dictionary."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        self.compress = [self._with(d) for d in (ordinary, toxic)]

    @staticmethod
    def _with(content: bytes):
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, source_size=WINDOW, dict_size=len(content), min_match=5, write_content_size=False, write_dict_id=False
        )
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary).compress

    def __call__(self, text: str | None) -> tuple[float, ...]:
        data = (text or "").lower().encode()
        ordinary, toxic = self.compress
        windows = (data[i : i + WINDOW] for i in range(0, max(1, len(data) - WINDOW + STRIDE), STRIDE))
        saved = np.array([len(ordinary(w)) - len(toxic(w)) for w in windows])
        return float(saved.max()), float(saved.mean()), *(float((saved >= g).mean()) for g in GAINS)


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 4000, max_chars: int = 20_000) -> DataFrame:
    """How likely every row of ``docs`` (``doc_id``, ``text``) is toxic.

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks the documents to learn from:
    at most ``max_labelled`` of each kind, taken in order of a hash, without
    texts longer than ``max_chars``. Half of them train the dictionaries; the
    other half calibrates how window gains count, each kind weighted to its share
    of all labels, so that scores don't depend on how many labels there are. A
    score covers every window of the whole text; a null text counts as empty. If labels of one kind are
    missing, all scores are 0. Other columns of ``docs`` are ignored.

    Returns ``doc_id``, ``score`` (0 to 1) and ``predicted``, 1 from 0.5 on.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic").distinct()
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("toxic") == kind).orderBy(order, "doc_id").limit(max_labelled) for kind in (0, 1)]
    # At most twice max_labelled ids are sent to the tasks.
    sample = stored(
        docs.where(F.length("text").between(1, max_chars)).select("doc_id", "text")
        .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
        .withColumn("trains", F.xxhash64("doc_id", F.lit("half")) % 2 == 0),
        "toxicity_sample",
    )
    texts: tuple[list[bytes], list[bytes]] = ([], [])
    for row in sample.where("trains").select("toxic", "text").collect():
        texts[row["toxic"]].append(row["text"].lower().encode())
    rest = {r["toxic"] for r in sample.where("not trains").select("toxic").distinct().collect()}
    if not (texts[0] and texts[1] and len(rest) == 2):
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    dictionaries = train_dictionaries(texts[1], texts[0])

    @F.pandas_udf(", ".join(f"{name} double" for name in FEATURES))
    def gains(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        measure = Gains(*dictionaries)
        for batch in batches:
            yield pd.DataFrame([measure(t) for t in batch], columns=list(FEATURES))

    def measured(rows: DataFrame, *columns: str) -> DataFrame:
        found = rows.select(*columns, gains("text").alias("gains")).select(*columns, "gains.*")
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(found)

    calibration = measured(sample.where("not trains"), "toxic").withColumn("label", F.col("toxic").cast("double"))
    # Each labelled document stands for those of its kind that were left out.
    stands_for = [max(1.0, counts[kind] / max_labelled) for kind in (0, 1)]
    calibration = calibration.withColumn("weight", F.when(F.col("toxic") == 1, stands_for[1]).otherwise(stands_for[0]))
    gained = stored(calibration.select("label", "weight", "features"), "toxicity_gains")
    model = LogisticRegression(regParam=0.001, weightCol="weight").fit(gained)
    score: Column = vector_to_array("probability")[1]
    return model.transform(measured(docs, "doc_id")).select("doc_id", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
