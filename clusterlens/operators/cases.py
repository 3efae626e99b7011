"""The case library: solved incidents with their symptoms, and the cases most like an open one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.functions.errors import UNKNOWN_CODE, error_fix, error_root_cause
from clusterlens.functions.time import seconds_between

DAY_S = 86_400


def with_symptoms(incidents: DataFrame, classified: DataFrame, probe_results: DataFrame, before_s: int = DAY_S) -> DataFrame:
    """``incidents`` with the errors and failed probes on their host in the ``before_s`` seconds up to ``opened_at``.

    Signs are joined by host and period of that length, of which an incident
    needs two, and then counted per incident and kind, so that adaptive
    execution can split a busy host's part of the join.
    """
    signs = classified.select("host", "ts", "error_code", F.lit(None).cast("string").alias("probe")).unionByName(
        probe_results.where(~F.col("ok")).select("host", "ts", F.lit(None).cast("string").alias("error_code"), "probe")
    )
    length = before_s * 1_000_000
    signs = signs.withColumn("period", F.floor(F.unix_micros("ts") / F.lit(length)))
    last = F.floor(F.unix_micros("opened_at") / F.lit(length))
    before = F.unix_micros("opened_at") - F.unix_micros("ts")
    hits = (
        incidents.select("incident_id", "host", "opened_at", F.explode(F.array(last - 1, last)).alias("period"))
        .join(signs, ["host", "period"])
        .where(before.between(0, length))
    )
    kinds = hits.groupBy("incident_id", "error_code", "probe").agg(F.count("*").alias("n"))
    known = F.col("error_code") != UNKNOWN_CODE
    found = kinds.groupBy("incident_id").agg(
        F.sum(F.when(F.col("error_code").isNotNull(), F.col("n"))).alias("errors"),
        F.array_sort(F.collect_set(F.when(known, F.col("error_code")))).alias("error_codes"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("rarity"), "error_code")))["error_code"].alias("top_code"),
        F.array_sort(F.collect_set("probe")).alias("failed_probes"),
    )
    none = F.array().cast("array<string>")
    return incidents.join(found, "incident_id", "left").select(
        *incidents.columns, F.coalesce("errors", F.lit(0)).alias("errors"), F.coalesce("error_codes", none).alias("error_codes"),
        "top_code", F.coalesce("failed_probes", none).alias("failed_probes"),
    )


def solved_cases(solved: DataFrame, classified: DataFrame, probe_results: DataFrame) -> DataFrame:
    """Solved incidents (``incident_id``, ``host``, ``opened_at``, ``closed_at``) as cases: symptoms, root cause, fix and hours to close."""
    return with_symptoms(solved, classified, probe_results).select(
        "incident_id", "host", "opened_at", "closed_at",
        (seconds_between(F.col("opened_at"), F.col("closed_at")) / 3600).alias("hours_to_close"),
        "errors", "error_codes", "top_code", error_root_cause(F.col("top_code")).alias("root_cause"),
        error_fix(F.col("top_code")).alias("fix"), "failed_probes",
    )


def similar_cases(incidents: DataFrame, cases: DataFrame, k: int = 3) -> DataFrame:
    """For each incident, the ``k`` cases that share the largest part of its error codes; later closed ones first.

    Both need ``incident_id`` and ``error_codes``. Incidents and cases are never
    paired: the sets of codes are, whose number depends on the error
    dictionary and not on the history, each with its ``k`` latest cases.
    """
    latest = Window.partitionBy("case_codes").orderBy(F.desc("closed_at"), "case_id")
    candidates = (
        cases.where(F.size("error_codes") > 0)
        .select(F.col("error_codes").alias("case_codes"), F.col("incident_id").alias("case_id"), "closed_at", "top_code", "root_cause", "fix")
        .withColumn("place", F.row_number().over(latest))
        .where(F.col("place") <= k)
        .drop("place")
    )
    wanted = incidents.select("error_codes").distinct()
    shared = (
        wanted.withColumn("code", F.explode("error_codes"))
        .join(candidates.select("case_codes").distinct().withColumn("code", F.explode("case_codes")), "code")
        .groupBy("error_codes", "case_codes")
        .agg(F.count("*").alias("n"))
    )
    similarity = F.col("n") / F.size(F.array_union("error_codes", "case_codes"))
    best = Window.partitionBy("error_codes").orderBy(F.desc("similarity"), F.desc("closed_at"), "case_id")
    ranked = (
        shared.withColumn("similarity", similarity)
        .join(candidates, "case_codes")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
    )
    return incidents.select("incident_id", "error_codes").join(ranked, "error_codes").select(
        "incident_id", "rank", "case_id", "similarity", "top_code", "root_cause", "fix"
    )
