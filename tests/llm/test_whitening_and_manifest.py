"""Exact covariances and Merkle proofs against plain computations."""

import hashlib
import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterlens.llm import manifest
from clusterlens.llm.manifest import folded, merkle_proofs, proof_digests, row_digest
from clusterlens.llm.queries import tamper_check
from clusterlens.llm.whitening import products, shared_bits, whiten


@pytest.mark.parametrize("limit", [1, 2, 300, 1 << 30, 1 << 41])
def test_shared_bits_give_exact_products(limit):
    levels = np.random.default_rng(1).integers(0, limit, (700, 5))
    levels[:, 2] = 0
    whole = levels.astype(object)
    assert (shared_bits(levels) == np.triu(whole.T @ whole)).all()


def test_products_of_levels_far_from_zero():
    levels = np.random.default_rng(2).integers(-50, 90, (20_000, 6)) + 1_000_000
    whole = np.column_stack([np.ones(len(levels), int), levels]).astype(object)
    assert (products(levels) == np.triu(whole.T @ whole)).all()


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("n", F.lit("own")).withColumn("whitened", F.lit("own"))


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(900, 6)) @ rng.normal(size=(6, 6)) * [1, 1, 1, 9, 1, 1] + 3
    sound = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(mixed)] + [(7, mixed[7].astype(np.float32).tolist())]
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1002, [math.nan] * 6), (1003, [math.inf] * 6), (1004, [1.0]), (1005, [])]
    got = whiten(vectors(spark, sound + odd).repartition(5), components=4).collect()
    x = np.array([[math.floor(64 * float(c)) + 1_000_000 for c in v] for _, v in sound])
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    n, sums = len(x), x.sum(axis=0)
    want = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    by_id = {i: w for (i, _), w in zip(sound, want, strict=True)}
    assert sorted(r["vec_id"] for r in got) == sorted(i for i, _ in sound)
    signs = np.sign(np.array(got[0]["whitened"]) * by_id[got[0]["vec_id"]])
    for r in got:
        assert np.allclose(np.array(r["whitened"]) * signs, by_id[r["vec_id"]], atol=1e-8)
        assert r["deviation"] == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[[i for i, _ in sound].index(r["vec_id"])], sums, strict=True))
        assert r["n"] == n and r["identity_error"] < 1e-9
    assert np.allclose(got[0]["explained"], values[::-1][:4] / values.sum())


def test_vectors_without_variance_or_without_rows(spark):
    same = whiten(vectors(spark, [(i, [1.0, 2.0]) for i in range(3)])).collect()
    assert [(r["whitened"], r["deviation"]) for r in same] == [([], 0)] * 3
    line = whiten(vectors(spark, [(i, [float(i), -2.0 * i]) for i in range(4)])).collect()
    assert all(len(r["whitened"]) == 1 for r in line) and line[0]["explained"] == pytest.approx([1.0])
    assert whiten(vectors(spark, [(1, None)])).count() == whiten(vectors(spark, [])).count() == 0
    far = whiten(vectors(spark, [(0, [0.0]), (1, [3e38]), (2, [1e9])])).collect()
    assert {r["vec_id"]: r["deviation"] for r in far}[1] is None


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climb(nodes):
    """Root of the nodes, and the siblings on each one's way there."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, proof in enumerate(proofs):
            run = at[i] - at[i] % 3
            proof += [nodes[j] for j in range(run, min(run + 3, len(nodes))) if j != at[i]]
            at[i] //= 3
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def plain_manifest(rows):
    """(root, {row: (subroot, siblings up to the root)}) for (group, number, digest) rows."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(row[0], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([r[2] for r in groups[g]]) for g in order}
    root, upper = climb([trees[g][0] for g in order])
    found = {}
    for g, above in zip(order, upper, strict=True):
        for row, proof in zip(groups[g], trees[g][1], strict=True):
            found.setdefault(row, []).append((trees[g][0], "".join(proof + above)))
    return root, {row: sorted(v) for row, v in found.items()}


def check_manifest(spark, rows):
    table = spark.createDataFrame(rows, "kind string, id long, digest string").withColumn("tree", F.lit("own")).withColumn("place", F.lit("own"))
    got = merkle_proofs(table, "digest", "kind", "id")
    got = got.select("row", "subroot", "root", proof_digests(F.col("proof")).alias("siblings"), folded(F.col("row.digest"), F.col("proof")).alias("folded"))
    root, want = plain_manifest(rows)
    found = {}
    for r in got.collect():
        assert r["root"] == r["folded"] == root and r["row"]["tree"] == "own"
        found.setdefault((r["row"]["kind"], r["row"]["id"], r["row"]["digest"]), []).append((r["subroot"], r["siblings"]))
    assert {row: sorted(v) for row, v in found.items()} == want


@pytest.mark.parametrize("depth", [1, 2, 6])
def test_manifest_matches_plain_trees(spark, monkeypatch, depth):
    monkeypatch.setattr(manifest, "DEPTH", depth)
    monkeypatch.setattr(manifest, "BLOCK", 3**depth)
    rng = random.Random(depth)
    ids = rng.sample(range(-300, 900), 150) + [2**62, -(2**63), 2**63 - 1]
    check_manifest(spark, [(rng.choice(["a", "b", "b", "é", "z", None]), i, sha(str(i))) for i in ids])


def test_manifest_of_repeated_and_missing_ids(spark):
    rng = random.Random(4)
    rows = [(rng.choice("ab"), rng.choice([None, *range(5)]), sha(str(rng.randrange(9)))) for _ in range(60)]
    check_manifest(spark, rows)
    check_manifest(spark, [(None, None, sha("only"))])


def test_manifest_of_nothing(spark):
    assert merkle_proofs(spark.createDataFrame([], "kind string, id long, digest string"), "digest", "kind", "id").count() == 0


def test_row_digests_tell_null_from_text(spark):
    rows = spark.createDataFrame([(1, None, "é\n"), (None, "-", "")], "a long, b string, c string")
    got = [r[0] for r in rows.select(row_digest([F.col("a"), F.col("b"), F.col("c")])).collect()]
    assert got == [sha("1:1", "-", "3:é\n"), sha("-", "1:-", "0:")]


def test_deleted_line_ends_are_detected(spark, tmp_path):
    rng = random.Random(6)
    rows = [(i, rng.choice([None, "", "one line", "two\nlines\n", "é\n"]), rng.choice(["en", None]), rng.choice(["web", "book", None]), i) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))

    def leaf(i, text, lang, source, n):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)))

    root, want = plain_manifest([(r[3], r[0], leaf(*r)) for r in rows])
    for r in tamper_check(spark, str(tmp_path)).collect():
        row = rows[r["doc_id"]]
        ((subroot, siblings),) = want[row[3], row[0], leaf(*row)]
        assert (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) == (leaf(*row), subroot, root, sha(siblings))
        changed = zlib.crc32(str(row[0]).encode()) % 2 == 0 and "\n" in (row[1] or "")
        assert r["verified"] == (r["folded_root"] == root) == (not changed)
