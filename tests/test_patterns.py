"""Rules, precursors, leaks and suspects against plain searches over all possibilities. All rows are made up for the tests."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from clusterlens.operators import patterns
from clusterlens.plans import jobs

CODES = ["SKEW", "OOM", "KVNO", "TRUST", "UNKNOWN"]
START = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)


def at(minutes):
    return None if minutes is None else START + dt.timedelta(minutes=minutes)


def errors(spark, rows):
    """``rows`` of (event_id, minute, host, code) as classified events."""
    return spark.createDataFrame([(i, at(t), h, c) for i, t, h, c in rows], "event_id long, ts timestamp, host string, error_code string")


def probes(spark, rows):
    """``rows`` of (minute, host, probe, ok, process_alive)."""
    table = [(i, at(t), *rest) for i, (t, *rest) in enumerate(rows)]
    return spark.createDataFrame(table, "probe_id long, ts timestamp, host string, probe string, ok boolean, process_alive boolean")


@pytest.fixture(scope="module")
def history():
    rng = random.Random(4)
    logged = [(i, rng.randrange(6000), rng.choice("aaab"), rng.choice(CODES)) for i in range(500)]
    probed = [(rng.randrange(6000), rng.choice("aabc"), rng.choice(["port", "port", "kinit"]), rng.choice([True, False, None]), rng.choice([True, True, None, False])) for _ in range(300)]
    # Errors at the very start and end of a probe's period, and ties.
    return [*logged, (900, 100, "c", "OOM"), (901, 100, "c", "SKEW"), (902, 460, "c", "KVNO")], [*probed, (460, "c", "port", False, True)]


def test_rules_match_counting_every_set(spark, history):
    logged, probed = history
    cells = defaultdict(set)
    for _, t, host, code in logged:
        if code != "UNKNOWN":
            cells[host, t // 60].add(code)
    for t, host, probe, ok, _ in probed:
        if ok is False:
            cells[host, t // 60].add(f"probe:{probe}")
    sets = list(cells.values())
    having = {frozenset(c): sum(set(c) <= s for s in sets) for n in range(1, 8) for c in itertools.combinations(sorted(set().union(*sets)), n)}
    ratio = {(s - {i}, i): n / having[s - {i}] for s, n in having.items() if len(s) > 1 and n >= 3 and n / len(sets) >= 0.01 for i in s}
    want = {}
    for (s, i), confidence in ratio.items():
        fewer = [frozenset(f) for n in range(1, len(s)) for f in itertools.combinations(s, n)]
        if confidence >= 0.3 and all(ratio[f, i] < confidence for f in fewer):
            n = having[s | {i}]
            want[tuple(sorted(s)), i] = (n, n / len(sets), confidence, confidence / (having[frozenset([i])] / len(sets)))
    found = patterns.symptom_rules(errors(spark, logged), probes(spark, probed), min_support=0.01, min_confidence=0.3).collect()
    got = {(tuple(r["symptoms"]), r["implied"]): tuple(r)[2:] for r in found}
    assert len(want) > 3 and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_precursors_match_listing_every_sequence(spark, history):
    logged, probed = history
    totals, counts = Counter(), defaultdict(Counter)
    for t, host, probe, ok, alive in probed:
        kind = "healthy" if ok else "hang" if ok is False and alive else None
        if probe == "port" and kind:
            before = sorted((s, i, c) for i, s, h, c in logged if h == host and t - 360 <= s < t and c != "UNKNOWN")
            order = list(dict.fromkeys(c for _, _, c in before))
            totals[kind] += 1
            for n in range(1, len(order) + 1):
                for sequence in itertools.combinations(order, n):
                    counts[sequence][kind] += 1
    want = {s: (n["hang"], n["healthy"]) for s, n in counts.items() if n["hang"] >= 3}
    found = patterns.hang_precursors(errors(spark, logged), probes(spark, probed)).collect()
    assert len(want) > 5 and {tuple(r["codes"]): (r["hangs"], r["healthy"]) for r in found} == want
    for r in found:
        shares = r["hangs"] / totals["hang"], r["healthy"] / totals["healthy"]
        assert (r["hang_share"], r["healthy_share"]) == pytest.approx(shares)
        assert r["lift"] == (pytest.approx(shares[0] / shares[1]) if shares[1] else None)


def test_no_history_teaches_nothing(spark, history):
    none, unprobed = errors(spark, []), probes(spark, [])
    assert patterns.symptom_rules(none, unprobed).count() == 0
    assert patterns.hang_precursors(none, unprobed).count() == 0
    assert patterns.hang_precursors(none, probes(spark, history[1])).count() == 0


def residuals(x, y):
    line = np.polyval(np.polyfit(x, y, 1), x) if len(set(x)) > 1 else np.mean(y)
    return float(((y - line) ** 2).sum())


def cheapest(x, y, shortest, cost):
    """(cost, pieces) of the best way to cut the series, by trying all."""
    best = {0: (0.0, 0)}
    for end in range(1, len(x) + 1):
        if end == len(x) or x[end] != x[end - 1]:
            ways = [(c + residuals(x[a:end], y[a:end]) + cost, n + 1) for a, (c, n) in best.items() if end - a >= shortest]
            if ways:
                best[end] = min(ways)
    return best.get(len(x), (0.0, 1))


def test_series_are_cut_where_it_costs_least(spark):
    rng = np.random.default_rng(3)
    rows, want = [], {}
    for p in range(40):
        n = int(rng.integers(1, 40))
        minutes = np.sort(rng.integers(0, 60, n)) * 1440
        y = np.round(np.where(rng.random() < 0.5, 0, minutes / 1440 * 30) % 300 + rng.choice([0, 500], n).cumsum() * (rng.random(n) < 0.2) + rng.normal(0, 9, n), 3)
        rows += [("h", f"p{p}", at(int(m)), 100.0, 100.0 + float(v), i) for i, (m, v) in enumerate(zip(minutes, y, strict=True))]
        want[f"p{p}"] = cheapest(minutes / 1440, y, 3, 20_000.0)[1]
    table = spark.createDataFrame(rows, "host string, process string, ts timestamp, heap_mb double, rss_mb double, threads int")
    found = patterns.leaks_across_restarts(table, START.replace(tzinfo=None), shortest=3, piece_cost=20_000.0).collect()
    assert max(want.values()) > 3 and {r["process"]: r["pieces"] for r in found} == want


def test_restarts_hide_no_leak_and_a_jump_is_none(spark):
    days = range(30)
    series = {
        "restarted": [100 * (d % 10) for d in days], "jumped": [100 if d < 15 else 2000 for d in days],
        "flat": [50 for _ in days], "steady": [20 * d for d in days], "new": [10, 900],
    }
    rows = [("h", name, at(1440 * d), 10.0, 10.0 + v, 1) for name, values in series.items() for d, v in enumerate(values)]
    table = spark.createDataFrame([*rows, *rows[:9], ("h", "flat", at(5), None, 7.0, 1)], "host string, process string, ts timestamp, heap_mb double, rss_mb double, threads int")
    got = {r["process"]: r for r in patterns.leaks_across_restarts(table, START.replace(tzinfo=None)).collect()}
    assert {p: (r["pieces"], r["suspect"]) for p, r in got.items()} == {
        "restarted": (3, True), "jumped": (2, False), "flat": (1, False), "steady": (1, True), "new": (1, False)
    }
    assert got["restarted"]["slope_mb_per_day"] == pytest.approx(100) and got["restarted"]["r2"] == pytest.approx(1)
    assert got["jumped"]["r2"] is None and got["flat"]["r2"] is None and got["new"]["slope_mb_per_day"] is None


def test_suspects_ran_when_memory_ran_out(spark, history):
    logged, _ = history
    rng = random.Random(6)
    runs = []
    for _ in range(300):
        begun, text = rng.randrange(6000), rng.choice(["select {} from t", "SELECT  {}\nfrom T ", "insert {}", "drop x{}"])
        runs.append((rng.choice("aabcd"), begun, rng.choice([None, begun, begun + rng.randrange(300)]), text.format(rng.randrange(99))))
    want = defaultdict(lambda: [0, 0, set()])
    for host, begun, ended, text in runs:
        shape = want["".join(c for c in " ".join(text.lower().split()) if not c.isdigit())]
        shape[0] += 1
        if any(c == "OOM" and h == host and begun <= t <= (7000 if ended is None else ended) for _, t, h, c in logged):
            shape[1] += 1
            shape[2].add(host)
    table = spark.createDataFrame([(h, at(a), at(b), s) for h, a, b, s in runs], "host string, started_at timestamp, ended_at timestamp, statement string")
    found = patterns.oom_suspects(table, errors(spark, logged), at(7000)).collect()
    assert {r["shape"].replace("#", ""): (r["runs"], r["hit_runs"], r["servers"]) for r in found} == {s: (n, k, len(h)) for s, (n, k, h) in want.items() if k}
    overall = sum(k for _, k, _ in want.values()) / len(runs)
    assert all(r["lift"] == pytest.approx(r["hit_runs"] / r["runs"] / overall) for r in found)


def test_failover_breaks_what_the_replica_lacks(spark, tmp_path):
    keys = [("kdc01", p, 2) for p in "abcd"] + [("kdc02", p, 2) for p in "abcd"] + [("kdc03", "a", 2), ("kdc03", "b", 1), ("kdc03", "c", 3)]
    principal_keys = spark.createDataFrame([(k, p, v, at(0)) for k, p, v in keys], "kdc string, principal string, kvno int, changed_at timestamp")
    entries = [("h1", "/k", p, 2) for p in "abc"] + [("h2", "/k", "d", 2), ("h2", "/k", "a", 1)]
    keytabs = spark.createDataFrame([*entries, entries[0]], "host string, path string, principal string, kvno int")
    hosts = spark.createDataFrame([("h1", "east")], "host string, cluster string")
    paths = jobs.run_failover_check(spark, keytabs, principal_keys, hosts, at(9), str(tmp_path))
    assert {tuple(r) for r in spark.read.parquet(paths["summary"]).collect()} == {
        ("kdc02", "east", 3, 0, 0, 0, 0), ("kdc02", None, 1, 0, 0, 0, 0), ("kdc03", "east", 3, 0, 1, 1, 1), ("kdc03", None, 1, 1, 0, 0, 1)
    }
    broken = {(r["replica"], r["principal"], r["status"]) for r in spark.read.parquet(paths["breaking"]).collect()}
    assert broken == {("kdc03", "b", "ahead"), ("kdc03", "c", "stale"), ("kdc03", "d", "not_in_kdc")}
    alone = jobs.run_failover_check(spark, keytabs, principal_keys.where("kdc = 'kdc01'"), hosts, at(9), str(tmp_path / "alone"))
    assert spark.read.parquet(alone["summary"]).count() == 0
