"""The corpus operators applied to whole tables with production parameters.

Each function takes a session and the folder holding the corpus tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.llm.common import stored
from clusterlens.llm.decontaminate import find_leaks
from clusterlens.llm.exact_dedup import exact_dedup
from clusterlens.llm.katz import katz_scores
from clusterlens.llm.language import identify_language
from clusterlens.llm.manifest import folded, merkle_proofs, proof_digests, row_digest
from clusterlens.llm.mixing import mixing_plan
from clusterlens.llm.quality import judge_quality
from clusterlens.llm.simhash import near_duplicates
from clusterlens.llm.token_file import token_index, write_tokens
from clusterlens.llm.suffixes import remove_repeated_passages
from clusterlens.llm.toxicity import score_toxicity
from clusterlens.llm.urls import Rule, filter_urls
from clusterlens.llm.whitening import whiten
from clusterlens.session import work_path
from clusterlens.sources.tables import read_table

#: Parts of the web that are always taken or always left out.
URL_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each crawled page's URL may enter the corpus."""
    return filter_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    plan = mixing_plan(read_table(spark, sf_dir, "documents"))
    return plan.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with the same text, and the one of each that stays."""
    return exact_dedup(read_table(spark, sf_dir, "documents"))


def held_out(doc_id: str = "doc_id", one_in: int = 5) -> Column:
    """Whether a document is one of the fifth, or other part, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % one_in == 0, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of those whose language is known."""
    docs = read_table(spark, sf_dir, "documents")
    found = identify_language(docs, docs.where(~held_out()))
    return found.withColumn("held_out", held_out()).select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints nearly agree."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def trusted_texts(spark: SparkSession, sf_dir: str, docs: DataFrame) -> DataFrame:
    """The texts (``text``, ``lang``) of documents that labellers found good.

    Their ids are joined as bitmaps, one for each 32,768 ids. These are small
    enough for Spark to send them to the texts until ids are in the tens of
    millions; from then on texts are shuffled by range of ids.
    """
    good = read_table(spark, sf_dir, "labels").where("quality = 1")
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("doc_id")).alias("bits")
    good = stored(good.groupBy(F.bitmap_bucket_number("doc_id").alias("range")).agg(bits), "trusted_ids")
    texts = docs.select("text", "lang", F.bitmap_bucket_number("doc_id").alias("range"), F.bitmap_bit_position("doc_id").cast("int").alias("place"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("place") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return texts.join(good, "range").where(F.getbit(byte, F.col("place") % 8) == 1).select("text", "lang")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well a model of trusted text predicts each document, and whether that is good enough to keep it."""
    docs = read_table(spark, sf_dir, "documents")
    judged = judge_quality(docs, trusted_texts(spark, sf_dir, docs))
    return judged.select("doc.doc_id", "doc.lang", "perplexity", "most", "kept")


def token_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document lies in a token file of the corpus, read back from that file."""
    path = work_path(spark, "llm", "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(read_table(spark, sf_dir, "documents"), path, tokenizer, end_id=2)
    return token_index(spark, path)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled ones."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    scored = score_toxicity(read_table(spark, sf_dir, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents contain which benchmark items, whole or in reordered passages."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats passages that occur earlier in the corpus."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents")).drop("kept_text")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 32 components of largest variance of each embedding, uncorrelated and of variance 1."""
    white = whiten(read_table(spark, sf_dir, "embeddings"))
    found = white.select("*", F.posexplode("whitened").alias("at", "value"))
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.get("explained", F.col("at")).alias("explained"), "identity_error",
    )


def tamper_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's proof in a manifest of the corpus, and whether it still holds after line ends were deleted from half of the texts."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0) & F.contains("text", F.lit("\n"))
    shorter = F.replace("text", F.lit("\n"), F.lit(""))
    leaves = read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", row_digest([*fields, F.col("text")]).alias("leaf"),
        F.when(tampered, row_digest([*fields, shorter])).alias("changed_leaf"),
    )
    proofs = merkle_proofs(leaves, digest="leaf", group="source", order="doc_id")
    found = proofs.select(
        "row.doc_id", "row.leaf", "subroot", "root", F.sha2(proof_digests(F.col("proof")), 256).alias("proof_sha256"),
        folded(F.coalesce("row.changed_leaf", "row.leaf"), F.col("proof")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How probable each document is under a word model of nine tenths of them, beside counting words without context."""
    docs = read_table(spark, sf_dir, "documents").withColumn("learn", ~held_out(one_in=10))
    return katz_scores(docs, "learn").select(
        "doc_id", held_out(one_in=10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
