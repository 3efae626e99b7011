"""Source mixing, URL verdicts, token files and decontamination on small rows."""

import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clusterlens.llm import token_file
from clusterlens.llm.decontaminate import covered_items, find_leaks, tile, without_leaks
from clusterlens.llm.mixing import mix_sources, mixing_plan, source_targets
from clusterlens.llm.token_file import pack, read_tokens, token_index, unpack, write_tokens
from clusterlens.llm.urls import Rule, filter_urls


def poured(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Targets by pouring what is left over those not yet full, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, full = dict.fromkeys(order, 0.0), share * sum(sizes.values()), set()
    while left > 1e-9:
        open_weight = sum(weight[s] for s in order if s not in full)
        if not open_weight:
            break
        extra, left = left, 0.0
        for s in order:
            if s not in full:
                target[s] += extra * weight[s] / open_weight
                if target[s] >= most * sizes[s]:
                    left += target[s] - most * sizes[s]
                    target[s] = most * sizes[s]
                    full.add(s)
    return target


def test_targets_match_pouring(spark):
    rng = random.Random(1)
    sizes = {f"s{i}": rng.choice([0, 3, 50, 4000]) + rng.randrange(9) for i in range(11)} | {None: 700, "é": 2}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(table).collect()}
    assert got == pytest.approx(poured(sizes))


def test_mix_repeats_documents_near_their_rate_and_agrees_on_reruns(documents):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 30), "en", rng.choice(["a", "b", "c", None])) for i in range(3000)] + [(None, None, None, "b")]
    docs = documents(*rows)
    plan = mixing_plan(docs).collect()
    taken, target = {}, {}
    for r in plan:
        assert r["copies"] <= 2 and r["size"] == len((r["doc"]["text"] or "").split())
        taken[r["doc"]["source"]] = taken.get(r["doc"]["source"], 0) + r["size"] * r["copies"]
        target[r["doc"]["source"]] = r["target"]
    assert taken == pytest.approx(target, rel=0.1)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in plan)
    assert mix_sources(docs.where("false")).count() == 0


def test_url_rules_and_parts(spark):
    rules = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("com", "/de/", "block"), Rule("com", "/fr/", "allow")]
    urls = {
        "http://a.example.org/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://EXAMPLE.ORG/Es/1": ("example.org", "/Es/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "http://x.com?u=http://b.org/": ("x.com", "", None, None),
        "no scheme.org/": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = [(i, u) for i, u in enumerate(urls)] + [(100 + i, f"http://s{i}.com/{'de' if i % 2 else 'fr'}/{i}") for i in range(200)]
    rows += [(900 + i, f"http://n{i}.net/{'de' if i % 2 else 'fr'}/{i}") for i in range(40)]
    got = {r["page_id"]: r for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert verdict is None or rule is None or got[i]["verdict"] == verdict
    assert sum(got[900 + i]["verdict"] == ("block" if i % 2 else "allow") for i in range(40)) >= 36
    nothing = filter_urls(spark.createDataFrame(rows[:0], "page_id long, url string"), rules)
    assert nothing.count() == 0


def test_words_pack_and_unpack():
    rng = np.random.default_rng(1)
    for n in (0, 1, 127, 128, 129, 5000):
        for top in (1, 2, 300, 40_000, 2**31, 2**32):
            ids = rng.integers(0, top, n).astype(np.uint32)
            ids[rng.random(n) < 0.5] //= max(1, top // 7)
            words, ends = pack(ids)
            assert (unpack(words, ends, n) == ids).all()


def test_token_file_holds_what_the_tokenizer_gives(spark, documents, tmp_path):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "byte_bpe_50k.json")
    texts = [None, "", " ", "a  b", "a   b ", "\n a", "a\n  b", "a \n b", "x\t y  z", "don't, stop!!  now", "a\n\n\nb\n", "été 中文.\nNeu \U0001f600 12,5"]
    rows = [(i * 7 % 40, t) for i, t in enumerate(texts * 2)] + [(None, "last word")]
    write_tokens(documents(*rows), str(tmp_path / "tokens"), path, end_id=2)
    encode = Tokenizer.from_file(path).encode
    start, want = 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = [*encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, ids))
        start += len(ids)
    assert [tuple(r) for r in read_tokens(spark, str(tmp_path / "tokens")).orderBy("start").collect()] == want
    index = [tuple(r) for r in token_index(spark, str(tmp_path / "tokens")).orderBy("start").collect()]
    assert index == [(d, s, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for d, s, ids in want]


def test_pieces_give_the_ids_of_whole_texts(monkeypatch):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "byte_bpe_50k.json")
    monkeypatch.setattr(token_file, "CACHED_PIECES", 60)
    encoder, rng = token_file.PieceEncoder(path), random.Random(8)
    added = [t.content for t in encoder.tokenizer.get_added_tokens_decoder().values()]
    parts = [*added, *(t[:-1] for t in added), " ", "\n", "\t", "\xa0", "a", "Word", "don't", "12", "é", "中", ",", "\u2028"]
    for _ in range(60):
        texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(50)]
        texts += [" ".join(f"w{rng.randrange(90)}" for _ in range(9)) for _ in range(5)]
        want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert [ids.tolist() for ids in encoder(texts)] == want


def test_pieces_with_equal_hashes_keep_their_own_ids(monkeypatch):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(token_file, "CACHED_PIECES", 60)
    monkeypatch.setattr(token_file, "hash", len, raising=False)
    encoder, rng = token_file.PieceEncoder(os.path.join(folder, "byte_bpe_50k.json")), random.Random(9)
    for _ in range(40):
        texts = [" ".join(f"w{rng.randrange(150)}" for _ in range(9)) for _ in range(5)]
        want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert [ids.tolist() for ids in encoder(texts)] == want


def test_known_pieces_take_little_memory():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    encoder, n = token_file.PieceEncoder(os.path.join(folder, "byte_bpe_50k.json")), 100_000
    tracemalloc.start()
    try:
        arrow = pa.total_allocated_bytes()
        for at in range(0, n, 10_000):
            encoder([" ".join(f"w{i}" for i in range(at, at + 10_000))])
        taken = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    finally:
        tracemalloc.stop()
    assert taken < 100 * n


def test_leaks_are_found_in_any_order(spark, documents):
    item = [f"w{i}" for i in range(30)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    turned = " ".join([*item[20:], "and", *item[:10], "then", *item[10:20]])
    docs = documents(
        (1, "before " + " ".join(item).upper() + ", after"), (2, turned), (3, " ".join(item[:20])), (4, " ".join(item[:10] * 3)),
        (5, None), (6, "too short"), (7, " ".join(f"{a} x" for a in item)),
    )
    for bits in (26, 15):
        assert sorted((r["doc_id"], r["item_id"]) for r in find_leaks(docs, benchmark, bits=bits).collect()) == [(1, 1), (2, 1)]
        assert sorted(r["doc_id"] for r in without_leaks(docs, benchmark, bits=bits).collect()) == [3, 4, 5, 6, 7]
    assert find_leaks(docs, benchmark.where("false")).count() == 0
    assert find_leaks(docs.where("false"), benchmark).count() == 0


def test_joined_seeds_find_what_tiling_every_pair_finds(spark, documents):
    rng = random.Random(5)
    items = [(i % 18, " ".join(rng.choices("abcdefgh", k=rng.randrange(3, 40)))) for i in range(20)]
    texts = []
    for _ in range(60):
        parts = [" ".join(rng.choices("abcdefgh", k=rng.randrange(12)))]
        for _, item in rng.sample(items, 2):
            own = item.split()
            cut = rng.randrange(len(own))
            parts += [" ".join(own[cut:]), rng.choice(["", "x", "a b"]), " ".join(own[:cut])]
        texts.append(" ".join(parts))
    texts += texts[:5]
    want = []
    for doc_id, text in enumerate(texts):
        for item_id, item in items:
            both = [item.split(), text.split()]
            if len(both[0]) >= 5 and (share := tile(*[[ord(w) for w in t] for t in both], 5) / len(both[0])) >= 0.8:
                want.append((doc_id, item_id, share))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert len(want) > 60
    for bits in (26, 15):
        found = find_leaks(documents(*enumerate(texts)), benchmark, bits=bits)
        assert sorted((r["doc_id"], r["item_id"], r["coverage"]) for r in found.collect()) == sorted(want)


def test_coverage_is_computed_once_in_one_python_worker(spark):
    """A task with two Python steps takes two workers, and an executor keeps both with all that they remember."""
    pairs = spark.createDataFrame([("d", "i", [0]), ("e", "i", [7])], "text_md5 string, item_md5 string, shared array<long>")
    items = spark.createDataFrame([("i", "five words made up here")], "id string, text string")
    found = covered_items(pairs, items, 5, 0.8)
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [tuple(r) for r in found.collect()] == [("d", "i", 1.0)]
