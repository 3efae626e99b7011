"""The word model against a plain computation of the same probabilities."""

import math
import random
from collections import Counter, defaultdict

import pytest

from clusterlens.llm import katz
from clusterlens.llm.katz import good_turing, katz_scores


class PlainModel:
    """The model of some texts, by definition: recursive, with a dictionary for each length."""

    def __init__(self, texts, order):
        self.counts = [Counter() for _ in range(order + 1)]
        self.after = [defaultdict(set) for _ in range(order + 1)]
        for words in texts:
            for n in range(1, order + 1):
                for i in range(len(words)):
                    gram = tuple((["<start>"] * (n - 1) + words)[i : i + n])
                    self.counts[n][gram] += 1
                    self.after[n][gram[:-1]].add(gram[-1])
        self.kept = [None, *(good_turing([sum(c == r for c in counts.values()) for r in range(1, 7)]) for counts in self.counts[1:])]
        self.known = {w for (w,) in self.counts[1]}

    def chance(self, context, word):
        n = len(context) + 1
        after = self.after[n][context]
        total = sum(self.counts[n][*context, w] for w in after)

        def lower(w):
            return self.chance(context[1:], w) if context else float(w not in self.known)

        if not total:
            return lower(word)
        kept = {w: self.counts[n][*context, w] * self.kept[n][min(self.counts[n][*context, w], 6)] for w in after}
        total += all(self.counts[n][*context, w] > 5 for w in after)
        if word in after:
            return kept[word] / total
        return (1 - sum(kept.values()) / total) / (1 - sum(map(lower, after))) * lower(word)


def made_up_texts(rng, n):
    words = [w + mark for w in ("the", "Of", "fox", "élan", "x") for mark in ("", ",", "ing", "s")]
    return [" ".join(rng.choices(words, weights=[20 // (i + 1) + 1 for i in range(20)], k=rng.randrange(1, 30))) for _ in range(n)]


@pytest.mark.parametrize(("order", "wide"), [(1, 1e-3), (2, 1e-3), (2, 0.05), (3, 0.02)])
def test_scores_match_the_plain_model(documents, monkeypatch, order, wide):
    monkeypatch.setattr(katz, "WIDE", wide)
    monkeypatch.setattr(katz, "SHARD_TOKENS", 500)
    monkeypatch.setattr(katz, "BLOCK_BYTES", 700)
    rng = random.Random(order)
    texts = [*made_up_texts(rng, 120), None, "", " \x0b ", "the the the NEW new\n", "Éa\x1cb \x85"]
    docs = documents(*enumerate(texts)).repartition(3)
    tokens = [[*(t or "").translate({c: c + 32 for c in range(65, 91)}).replace("\x0b", " ").replace("\n", " ").split(" "), "<end>"] for t in texts]
    tokens = [[w for w in words if w] for words in tokens]
    model = PlainModel([words for i, words in enumerate(tokens) if i % 4], order)
    vocabulary = [*model.known, "<unknown>"]
    for context in list(model.after[order])[:50]:
        assert sum(model.chance(context, w) for w in vocabulary) == pytest.approx(1)
    n = sum(model.counts[1].values())
    got = katz_scores(docs.withColumn("learn", docs["doc_id"] % 4 != 0), "learn", order).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(len(texts)))
    for r in got:
        words = tokens[r["doc_id"]]
        padded = ["<start>"] * (order - 1) + words
        want = sum(math.log10(model.chance(tuple(padded[i : i + order - 1]), w)) for i, w in enumerate(words))
        base = sum(math.log10((model.counts[1][w,] + 0.1) / (n + 0.1 * len(vocabulary))) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in model.known for w in words), n)
        assert (r["score"], r["base_score"]) == pytest.approx((want, base), rel=1e-6)


def test_nothing_to_score_or_to_learn(documents):
    docs = documents((None, "a b"), (None, None), (3, "c"))
    nothing = docs.withColumn("learn", docs["doc_id"] < 0)
    assert {(r["doc_id"], r["n_tokens"], r["score"]) for r in katz_scores(nothing, "learn").collect()} == {(None, 3, 0.0), (None, 1, 0.0), (3, 2, 0.0)}
    assert katz_scores(nothing.where("false"), "learn").count() == 0
