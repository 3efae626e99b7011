"""What the fleet's history teaches: symptoms that belong together, errors that come
before a hang, leaks that restarts hide, and queries that run when memory runs out."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.functions.errors import ERROR_DICTIONARY, UNKNOWN_CODE
from clusterlens.functions.text import norm_space_lower
from clusterlens.functions.time import ts_lit, utc_hour
from clusterlens.operators.diagnostics import off_heap_samples
from clusterlens.operators.graph import cut
from clusterlens.operators.sequences import next_at

#: Keeps a rounded minimum share from excluding counts that lie exactly on it.
ROUNDING = 1 - 1e-9

# --------------------------------------------------------------------------- symptoms


def symptom_rules(classified: DataFrame, probe_results: DataFrame, min_cells: int = 3, min_support: float = 0.002,
                  min_confidence: float = 0.6) -> DataFrame:
    """Which symptoms on a host in an hour bring a further one with them.

    Symptoms are error codes and, as ``probe:`` and its name, failed probes. A
    rule is left out if fewer of its symptoms imply the same with at least the
    same confidence. The sets are found by FP-growth over one row for each
    host and hour, so busy hosts weigh no more than quiet ones.
    """
    codes = classified.where(F.col("error_code") != UNKNOWN_CODE).select("host", utc_hour(F.col("ts")).alias("hour"), F.col("error_code").alias("symptom"))
    probes = probe_results.where(~F.col("ok")).select("host", utc_hour(F.col("ts")).alias("hour"), F.concat(F.lit("probe:"), "probe").alias("symptom"))
    cells = cut(codes.unionByName(probes).groupBy("host", "hour").agg(F.collect_set("symptom").alias("items")).select("items"))
    total = cells.count()
    least = max(min_support, min_cells / max(total, 1))
    growth = FPGrowth(itemsCol="items", minSupport=min(1.0, least * ROUNDING), minConfidence=min_confidence)
    found = growth.fit(cells).associationRules.select(
        F.array_sort("antecedent").alias("symptoms"), F.col("consequent")[0].alias("implied"),
        F.round(F.col("support") * total).cast("bigint").alias("cells"), "support", "confidence", "lift",
    )
    rules = cut(found.where((F.col("cells") >= min_cells) & (F.col("cells") / F.lit(float(max(total, 1))) >= min_support)))
    shorter = rules.select(F.col("symptoms").alias("fewer"), F.col("implied").alias("same"), F.col("confidence").alias("reached"))
    redundant = (
        (F.col("implied") == F.col("same")) & (F.size("fewer") < F.size("symptoms"))
        & (F.size(F.array_except("fewer", "symptoms")) == 0) & (F.col("reached") >= F.col("confidence"))
    )
    return rules.join(shorter, redundant, "left_anti")


# --------------------------------------------------------------------------- hangs


def errors_before_probes(classified: DataFrame, probe_results: DataFrame, within_s: int, codes: Sequence[str]) -> DataFrame:
    """The different codes logged on a host in the ``within_s`` seconds before each port probe, by first occurrence.

    Returns ``hang`` (the port failed while the process lived; false: it
    answered) and ``codes``. Each probe looks up the next error of each code
    from the start of its period, so it never meets all errors of its host.
    """
    hang = F.when(F.col("ok"), F.lit(False)).when(~F.col("ok") & F.col("process_alive"), F.lit(True))
    probes = probe_results.where((F.col("probe") == "port") & hang.isNotNull()).select(
        "probe_id", hang.alias("hang"), "host", F.col("ts").alias("until"),
        (F.col("ts") - F.make_dt_interval(secs=F.lit(within_s))).alias("ts"),
        F.explode(F.array(*map(F.lit, codes))).alias("error_code"),
    )
    errors = classified.where(F.col("error_code").isin(*codes)).groupBy("host", "error_code", "ts").agg(F.min("event_id").alias("event_id"))
    first = errors.select("host", "error_code", "ts", F.struct("ts", "event_id", "error_code").alias("first"))
    found = next_at(probes, first, ["host", "error_code"], "first")
    met = F.sort_array(F.collect_list(F.when(F.col("first.ts") < F.col("until"), F.col("first"))))
    return found.groupBy("probe_id", "hang").agg(met.alias("met")).select("hang", F.col("met.error_code").alias("codes"))


def hang_precursors(classified: DataFrame, probe_results: DataFrame, within_s: int = 6 * 3600, min_hangs: int = 3) -> DataFrame:
    """Sequences of error codes before hangs, and how much rarer they are before healthy probes.

    PrefixSpan finds the sequences that precede at least ``min_hangs`` hangs.
    They are then counted over the different orders in which codes occurred,
    which are few, not over the probes.
    """
    codes = [entry[0] for entry in ERROR_DICTIONARY]
    before = errors_before_probes(classified, probe_results, within_s, codes)
    orders = cut(before.groupBy("codes").agg(F.count_if("hang").alias("hangs"), F.count_if(~F.col("hang")).alias("healthy")))
    hangs, healthy = orders.agg(F.coalesce(F.sum("hangs"), F.lit(0)), F.coalesce(F.sum("healthy"), F.lit(0))).first()
    each = orders.select(F.explode(F.array_repeat(F.transform("codes", lambda c: F.array(c)), F.col("hangs").cast("int"))).alias("sequence"))
    span = PrefixSpan(minSupport=min(1.0, min_hangs / max(hangs, 1) * ROUNDING), maxPatternLength=len(codes))
    patterns = span.findFrequentSequentialPatterns(each).select(F.flatten("sequence").alias("pattern"))
    places = F.transform("pattern", lambda c: F.array_position("codes", c))
    in_order = (F.array_min(places) > 0) & (places == F.array_sort(places))
    starts = orders.select("*", F.explode("codes").alias("start"))
    counted = patterns.join(starts, (F.col("pattern")[0] == F.col("start")) & in_order).groupBy("pattern").agg(
        F.sum("hangs").alias("hangs"), F.sum("healthy").alias("healthy")
    )
    shares = counted.where(F.col("hangs") >= min_hangs).select(
        F.col("pattern").alias("codes"), "hangs", "healthy", (F.col("hangs") / F.lit(float(max(hangs, 1)))).alias("hang_share"),
        F.when(F.lit(healthy > 0), F.col("healthy") / F.lit(float(max(healthy, 1)))).alias("healthy_share"),
    )
    return shares.withColumn("lift", F.when(F.col("healthy") > 0, F.col("hang_share") / F.col("healthy_share")))


# --------------------------------------------------------------------------- memory


class Series:
    """Samples of one process, summed up to each of their times, so that any piece's line follows from two differences."""

    def __init__(self, times: pd.DataFrame) -> None:
        x, n = times["x"].to_numpy(), times["n"].to_numpy(float)
        level = times["y"].sum() / n.sum()
        x = x - x.mean()
        y, yy = times["y"] - n * level, times["yy"] - 2 * level * times["y"] + n * level**2
        moments = np.stack([n, n * x, n * x * x, y, x * y, yy])
        self.sums = np.concatenate([np.zeros((6, 1)), moments.cumsum(axis=1)], axis=1)

    def spread(self, start: np.ndarray, end: np.ndarray | int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sums of squares and products of x and y around their means, from the ``start``-th time up to before the ``end``-th."""
        n, x, xx, y, xy, yy = self.sums[:, end].reshape(6, -1) - self.sums[:, start]
        # One time has no spread, whatever rounding leaves.
        several = np.asarray(end) - start > 1
        return np.where(several, xx - x * x / n, 0.0), np.where(several, xy - x * y / n, 0.0), np.maximum(yy - y * y / n, 0.0)

    def residuals(self, start: np.ndarray, end: int) -> np.ndarray:
        xx, xy, yy = self.spread(start, end)
        return np.maximum(yy - np.divide(xy * xy, xx, out=np.zeros_like(xx), where=xx > 0), 0.0)

    def cut(self, shortest: int, cost: float) -> list[int]:
        """Where pieces of at least ``shortest`` samples start, for the least sum of squared residuals plus ``cost`` a piece."""
        counts, last = self.sums[0], self.sums.shape[1] - 1
        best, pieces, came_from = np.full(last + 1, np.inf), np.zeros(last + 1, int), np.zeros(last + 1, int)
        best[0] = 0.0
        # A start that a later one has beaten stays until a piece can begin at that later one.
        starts, beaten_at = np.array([0]), np.full(last + 1, np.inf)
        for end in range(1, last + 1):
            starts = starts[counts[end] - beaten_at[starts] < shortest]
            fit = starts[counts[end] - counts[starts] >= shortest]
            if len(fit):
                total = best[fit] + self.residuals(fit, end)
                chosen = np.lexsort((pieces[fit], total))[0]
                best[end], pieces[end], came_from[end] = total[chosen] + cost, pieces[fit[chosen]] + 1, fit[chosen]
                beaten = fit[total > best[end]]
                beaten_at[beaten] = np.minimum(beaten_at[beaten], counts[end])
                starts = np.append(starts, end)
        found, at = [], last
        while at > 0:
            at = came_from[at]
            found.append(int(at))
        return found[::-1]


def leaks_across_restarts(process_metrics: DataFrame, origin, min_mb_per_day: float = 10.0, min_r2: float = 0.8,
                          shortest: int = 5, piece_cost: float = 50_000.0) -> DataFrame:
    """Per process, the growth of off-heap memory between restarts, and whether it is a suspected leak.

    Each series is cut where its level or trend changes: pieces have at least
    ``shortest`` samples, and the sum of squared residuals around their lines
    plus ``piece_cost`` for each piece is the least possible. The slope is the
    one that fits all pieces best, each with its own intercept, so neither a
    restart hides a leak nor a single jump looks like one.

    Samples are first summed by time. A task then holds one process's series,
    with a row for each time sampled, however many samples share it.
    """
    y = F.col("y")
    times = off_heap_samples(process_metrics, origin).groupBy("host", "process", "x").agg(
        F.count("*").alias("n"), F.sum(y).alias("y"), F.sum(y * y).alias("yy"), F.min(y).alias("low"), F.max(y).alias("high")
    )

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("x", ignore_index=True)
        series = Series(group)
        starts = np.array(series.cut(shortest, piece_cost))
        xx, xy, yy = (part.sum() for part in series.spread(starts, np.append(starts[1:], len(group))))
        low, high = group["low"].to_numpy(), group["high"].to_numpy()
        moves = (np.maximum.reduceat(high, starts) > np.minimum.reduceat(low, starts)).any()
        known = len(group) >= 3 and xx > 0
        row = {
            "host": group["host"][0], "process": group["process"][0], "pieces": len(starts),
            "slope_mb_per_day": xy / xx if known else None, "r2": xy * xy / (xx * yy) if known and moves else None,
        }
        return pd.DataFrame([row])

    fitted = times.groupBy("host", "process").applyInPandas(fit, "host string, process string, pieces long, slope_mb_per_day double, r2 double")
    suspect = (F.col("slope_mb_per_day") >= min_mb_per_day) & (F.col("r2") >= min_r2)
    return fitted.withColumn("suspect", F.coalesce(suspect, F.lit(False)))


# --------------------------------------------------------------------------- queries


def oom_suspects(query_runs: DataFrame, classified: DataFrame, as_of) -> DataFrame:
    """Query shapes that were running when their server ran out of memory, and how much more often than others.

    A shape is a statement without case, spacing and the values of numbers.
    Each run looks up the next memory error from its start, so runs and errors
    of a busy server are never paired. Statements are shuffled once for each shape.
    """
    shape = F.trim(norm_space_lower(F.regexp_replace("statement", r"\d+", "#")))
    shaped = query_runs.select("host", F.col("started_at").alias("ts"), F.coalesce("ended_at", ts_lit(as_of)).alias("until"), shape.alias("shape"))
    errors = classified.where(F.col("error_code") == "OOM").select("host", "ts", F.col("ts").alias("oom_at")).distinct()
    runs = next_at(shaped.select("host", "ts", "until", F.md5("shape").alias("id")), errors, ["host"], "oom_at")
    hit = F.coalesce(F.col("oom_at") <= F.col("until"), F.lit(False))
    by_server = runs.groupBy("id", "host").agg(F.count("*").alias("runs"), F.count_if(hit).alias("hit_runs"))
    by_shape = by_server.groupBy("id").agg(
        F.sum("runs").alias("runs"), F.sum("hit_runs").alias("hit_runs"), F.count_if(F.col("hit_runs") > 0).alias("servers")
    )
    overall = by_shape.agg(F.sum("hit_runs") / F.sum("runs")).scalar()
    texts = shaped.groupBy(F.md5("shape").alias("id")).agg(F.first("shape").alias("shape"))
    share = F.col("hit_runs") / F.col("runs")
    return by_shape.where("hit_runs > 0").join(texts, "id").select(
        "shape", "runs", "hit_runs", "servers", share.alias("hit_share"), (share / overall).alias("lift")
    )
