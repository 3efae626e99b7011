"""Exact copies, near copies and repeated passages against plain searches."""

import hashlib
import random

import xxhash

from clusterlens.llm.exact_dedup import exact_dedup
from clusterlens.llm.simhash import close_pairs, near_duplicates, one_of_each
from clusterlens.llm.suffixes import LONG, remove_repeated_passages


def test_exact_dedup_keeps_the_largest_id_of_each_text(documents):
    rows = [(1, "Same"), (7, "sAME"), (3, "other"), (4, None), (5, ""), (None, "same"), (7, "SAME"), (8, "Ä"), (9, "ä")]
    rows += [(100 + i, "often") for i in range(50)]
    got = exact_dedup(documents(*rows), heavy_digests=2, tracked_digests=64).collect()
    assert len(got) == len(rows)
    same = [r for r in got if r["text_sha256"] == hashlib.sha256(b"same").hexdigest()]
    assert {(r["keep_id"], r["group_size"]) for r in same} == {(7, 4)}
    assert sum(r["kept"] for r in same) == 1
    assert {r["doc_id"] for r in got if r["kept"]} == {7, 3, 5, 8, 9, 149}


def test_exact_dedup_of_nothing(documents):
    assert exact_dedup(documents((1, "a")).where("false")).collect() == []


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_link_over_all_close_fingerprints(documents):
    rng = random.Random(5)
    base = [rng.choice("abcdefghijklmnop") * 3 + str(rng.randrange(50)) for _ in range(400)]
    texts = [None, "", "one", "One", "two words"]
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(400)] = "changed"
        texts.append(" ".join(words))
    texts += [" ".join(rng.sample(base, 40)) for _ in range(20)]
    prints = [plain_fingerprint(t) for t in texts]
    smallest = list(range(len(texts)))
    for _ in texts:
        smallest = [min(smallest[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    docs = documents(*enumerate(texts))
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", smallest[i]) for i, p in enumerate(prints)}
    assert sorted(r["doc_id"] for r in one_of_each(docs).collect()) == sorted(set(smallest))


def test_one_of_each_keeps_one_row_where_ids_repeat_or_lack(documents):
    got = one_of_each(documents((None, "a b c d e"), (2, "a b c d e"), (2, "a b c d e"), (None, "x"), (None, "x")))
    assert sorted((r["doc_id"] or 0, r["text"], r["row"]) for r in got.collect()) == [(0, "x", "own"), (2, "a b c d e", "own")]


def plain_removal(rows):
    """Every window of every text, in order of the ids."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        covered = [False] * len(data)
        for i in range(len(data) - LONG + 1):
            window = data[i : i + LONG]
            if window in seen:
                covered[i : i + LONG] = [True] * LONG
            seen.add(window)
        spans = sum(c and not before for before, c in zip([False, *covered], covered, strict=False))
        out[doc_id] = (len(data), sum(covered), spans, bytes(b for b, c in zip(data, covered, strict=True) if not c))
    return out


def test_repeated_passages_match_a_search_of_all_windows(documents):
    rng = random.Random(3)
    def noise(n):
        return "".join(rng.choice("abcdefgh é") for _ in range(n))

    shared = [noise(n) for n in (99, 100, 101, 180, 700)]
    rows = [(i, noise(50) + rng.choice(shared) + noise(rng.randrange(200)) + rng.choice(shared)) for i in range(40)]
    rows += [(50, None), (51, ""), (52, "x" * 450), (53, "ab" * 130), (54, shared[4]), (55, shared[4][:99]), (56, shared[4][300:])]
    rng.shuffle(rows)
    got = remove_repeated_passages(documents(*rows)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept_text"])) for r in got} == plain_removal(rows)
    assert all(r["kept_sha256"] == hashlib.sha256(r["kept_text"]).hexdigest() for r in got)


def test_texts_longer_than_a_block_are_searched_whole(documents):
    rng = random.Random(4)
    text = "".join(rng.choice("abcdefghij") for _ in range(1_300_000))
    rows = [(1, text), (2, text[1_040_000:1_060_000]), (3, "-" * 50 + text[1_048_500:1_048_700])]
    got = {r["doc_id"]: r["n_removed"] for r in remove_repeated_passages(documents(*rows)).collect()}
    assert got == {1: 0, 2: 20_000, 3: 200}


def test_rows_with_one_id_are_told_apart_by_text(documents):
    text = "".join(random.Random(6).choices("abcdefgh", k=300))
    got = remove_repeated_passages(documents((1, text), (1, text), (None, text[:150]), (1, None))).collect()
    assert sorted((r["n_bytes"], r["n_removed"]) for r in got) == [(0, 0), (150, 0), (300, 150), (300, 150)]


def test_segments_of_any_length_find_every_close_pair(spark):
    rng = random.Random(11)
    prints = {0, 2**64 - 1}
    for _ in range(60):
        base = rng.getrandbits(64)
        prints |= {base} | {base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 7))) for _ in range(3)}
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    for distance in (0, 1, 3, 4):
        want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= distance}
        for segments in (2, 3):
            found = [(r["src"], r["dst"]) for r in close_pairs(table, distance, segments).collect()]
            assert len(found) == len(want) and set(found) == want
