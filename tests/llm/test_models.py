"""Language, quality and toxicity models on held-out texts that the test makes up."""

import random

from clusterlens.llm import ngrams
from clusterlens.llm.language import identify_language
from clusterlens.llm.quality import good_documents, judge_quality
from clusterlens.llm.queries import trusted_texts
from clusterlens.llm.toxicity import score_toxicity

SYLLABLES = {"north": "ka lo mi su te ra no".split(), "south": "bru gha zel oth quo wiß fü".split()}


def text(rng, lang, n=80):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n)) + "."


def test_languages(documents):
    rng = random.Random(1)
    known = documents(*[(i, text(rng, lang), lang, "web") for i, lang in enumerate(["north", "south"] * 60)], (999, "kalo", None, "web"))
    new = [(i, text(rng, lang, 6), lang, "web") for i, lang in enumerate(["north", "south"] * 20)]
    odd = [(100, None, None, None), (101, "", None, None), (102, "12 !?", None, None), (None, "kalomi sute", None, None)]
    got = {r["doc_id"]: r for r in identify_language(documents(*new, *odd), known).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang, _ in new)
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (100, 101, 102))
    assert got[None]["lang_pred"] == "north" and all(0 <= r["score"] <= 1 for r in got.values())
    assert {r["lang_pred"] for r in identify_language(documents(*new), known.where("false")).collect()} == {"und"}


def test_languages_with_one_long_or_copied_text_are_learned(documents):
    rng = random.Random(9)
    long = text(rng, "south", 6000)
    known = documents((1, long, "south", "web"), *[(i, text(rng, "north", 400), "north", "web") for i in range(2, 12)], *[(i, long[:900], "copied", "web") for i in range(20, 60)])
    new = documents(*[(i, text(rng, lang, 9), lang, "web") for i, lang in enumerate(["north", "south"] * 5)])
    got = {r["doc_id"]: r["lang_pred"] for r in identify_language(new, known.where("lang != 'copied'"), training_chars=12_000).collect()}
    assert got == {i: lang for i, lang in enumerate(["north", "south"] * 5)}
    assert {r["lang_pred"] for r in identify_language(documents((1, long[:900])), known, training_chars=12_000).collect()} == {"copied"}


def test_many_known_ngrams_do_not_make_other_text_known(documents):
    rng = random.Random(5)
    # Text made up for this test: a million random signs, each passage written twice.
    signs = ["".join(map(chr, rng.choices(range(0x4E00, 0x5E00), k=50_000))) for _ in range(20)]
    known = [(i, text(rng, "north"), "north", "web") for i in range(60)] + [(100 + i, s, "signs", "web") for i, s in enumerate(signs * 2)]
    new = [(i, text(rng, "north", 20), "north", "web") for i in range(20)] + [(50, signs[0][:300], "signs", "web")]
    got = {r["doc_id"]: r["lang_pred"] for r in identify_language(documents(*new), documents(*known)).collect()}
    assert got == {i: lang for i, _, lang, _ in new}


def test_models_cut_into_tables_score_alike(documents, monkeypatch):
    rng = random.Random(6)
    docs = documents(*[(i, text(rng, lang), lang, "web") for i, lang in enumerate(["north", "south"] * 20)], (90, None), (91, ""), (0, "kalo"), (1, "kalo"))

    def scores():
        rows = identify_language(docs, docs.where("lang != 'en'")).collect()
        return sorted((r["doc_id"], r["lang_pred"], round(r["cross_entropy"] or 0, 4)) for r in rows)

    whole = scores()
    monkeypatch.setattr(ngrams, "TABLE_NGRAMS", 1000)
    assert scores() == whole
    monkeypatch.setattr(ngrams, "TABLE_MODELS", 1)
    assert scores() == whole


def test_quality(documents):
    rng = random.Random(2)
    good = [(i, text(rng, lang), lang, "web") for i, lang in enumerate(["north", "south"] * 80)]
    junk = [(500 + i, "!! ".join(text(rng, "north").upper().split()), "north", "web") for i in range(15)]
    docs = documents(*good, *junk, (900, None, "north", None), (901, "", None, None), (902, text(rng, "north"), None, None))
    judged = judge_quality(docs, docs.where("doc_id < 100"))
    assert {r["doc"]["doc_id"] for r in judged.collect() if r["kept"]} == {*range(160), 902}
    kept = good_documents(docs, docs.where("doc_id < 100"))
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {*range(160), 902}
    assert good_documents(docs, docs.where("false")).count() == 0
    assert judge_quality(docs, docs.where("false")).where("kept").count() == 0


def test_slightly_damaged_text_is_not_good(documents):
    rng = random.Random(4)
    good = [(i, text(rng, "north"), "north", "web") for i in range(120)]
    # Text damaged for this test: every 30th character is replaced.
    junk = [(500 + i, "".join("x" if k % 30 == 9 else c for k, c in enumerate(text(rng, "north"))), "north", "web") for i in range(40)]
    docs = documents(*good, *junk)
    kept = {r["doc_id"] for r in good_documents(docs, docs.where("doc_id < 100")).collect()}
    assert kept == set(range(120))


def test_trusted_texts_are_those_labelled_good(documents, spark, tmp_path):
    ids = [*range(-20, 60), *range(32_760, 32_780), 65_536, 65_537, 10**12, None]
    labels = [(i, int(i % 3 == 0)) for i in ids if i is not None and i % 5] + [(64, 1), (7, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    got = trusted_texts(spark, str(tmp_path), documents(*[(i, f"text {i}") for i in ids]))
    assert sorted(r["text"] for r in got.collect()) == sorted(f"text {i}" for i in ids if i is not None and i % 5 and i % 3 == 0)


def test_toxicity(documents, spark):
    rng = random.Random(3)
    insults = ["blockhead", "nitwit", "dunderhead"]  # made up for this test

    def row(i):
        words = text(rng, "north", 120).split()
        for _ in range(6 * (i % 2)):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        return i, " ".join(words)

    rows = [row(i) for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in score_toxicity(documents(*rows, (900, None), (901, "")), labels).collect()}
    assert sum(got[i]["predicted"] == i % 2 for i in range(400, 600)) >= 190
    assert got[900]["predicted"] == got[901]["predicted"] == 0
    assert {r["score"] for r in score_toxicity(documents(*rows[:5]), labels.where("toxic = 1")).collect()} == {0.0}


def test_toxicity_scores_do_not_depend_on_the_number_of_labels(documents, spark):
    rng = random.Random(7)

    def row(i):
        # The insult is made up for this test; an eighth of the ordinary texts quote it too.
        words = text(rng, "north", 40).split()
        if i < 200 or i % 8 == 0:
            words[10] = words[20] = "blockhead"
        return i, " ".join(words)

    docs = documents(*[row(i) for i in range(2600)])
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(2600)], "doc_id long, toxic int")

    insulting = docs.where("text like '%blockhead%'").select("doc_id")

    def mean_score(cap):
        return score_toxicity(docs, labels, cap).join(insulting, "doc_id").agg({"score": "avg"}).first()[0]

    assert abs(mean_score(200) - mean_score(4000)) < 0.15
