"""Fleet-wide findings: every audit's non-ok rows in one list, summaries and health scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.operators import audits

FINDING_COLUMNS = ["check", "host", "subject", "status"]

#: Score lost per distinct failed check.
CHECK_WEIGHTS = {
    "clock_skew": 30,
    "dns": 20,
    "kvno": 20,
    "keytab_mode": 15,
    "config": 10,
    "missing_principal": 10,
    "enctype": 5,
    "jce": 5,
    "long_job": 5,
    "proxy_user": 5,
}


def _findings(df: DataFrame, check: str, subject) -> DataFrame:
    return df.where(F.col("status") != "ok").select(
        F.lit(check).alias("check"), "host", subject.cast("string").alias("subject"), "status"
    )


def fleet_doctor(hosts: DataFrame, keytab_entries: DataFrame, principal_keys: DataFrame,
                 config_entries: DataFrame, query_runs: DataFrame, as_of) -> DataFrame:
    """All non-ok rows of the fleet audits as (check, host, subject, status)."""
    parts = [
        _findings(audits.audit_clock_skew(hosts), "clock_skew", F.col("host")),
        _findings(audits.audit_dns(hosts), "dns", F.col("host")),
        _findings(audits.audit_jce(hosts), "jce", F.col("host")),
        _findings(audits.audit_config(config_entries), "config", F.concat_ws("/", "component", "key")),
        _findings(audits.audit_keytab_modes(keytab_entries), "keytab_mode", F.col("path")),
        _findings(audits.audit_kvno(keytab_entries, principal_keys, as_of), "kvno", F.concat_ws(" ", "path", "principal")),
        _findings(audits.audit_enctypes(keytab_entries), "enctype", F.col("principal")),
        _findings(audits.missing_principals(hosts, keytab_entries), "missing_principal", F.col("principal")),
        _findings(audits.audit_long_jobs(query_runs, as_of), "long_job", F.col("run_id")),
        _findings(audits.audit_proxy_users(query_runs), "proxy_user", F.col("run_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def findings_by_cluster(findings: DataFrame, hosts: DataFrame) -> DataFrame:
    """Findings per cluster and check with cluster subtotals and a fleet total (rollup)."""
    tagged = findings.join(hosts.select("host", "cluster"), "host", "left")
    agg = tagged.rollup("cluster", "check").agg(
        F.count("*").alias("findings"),
        F.count_distinct("host").alias("hosts"),
        F.count_if(F.col("status") == "unknown").alias("unknown"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return agg.select(level.alias("node_level"), "cluster", "check", "findings", "hosts", "unknown")


def health_scorecard(hosts: DataFrame, findings: DataFrame, weights: Mapping[str, int] = CHECK_WEIGHTS) -> DataFrame:
    """Per host: distinct failed checks (unknown excluded), score 100 minus their weights
    (floored at 0) and dense rank of the score within the cluster."""
    weight = F.lit(0)
    for check, w in weights.items():
        weight = F.when(F.col("check") == check, F.lit(w)).otherwise(weight)
    failed = (
        findings.where(F.col("status") != "unknown")
        .select("host", "check")
        .distinct()
        .groupBy("host")
        .agg(F.count("*").alias("failed_checks"), F.sum(weight).alias("lost"))
    )
    scored = hosts.select("host", "cluster").join(failed, "host", "left").select(
        "host",
        "cluster",
        F.coalesce("failed_checks", F.lit(0)).cast("int").alias("failed_checks"),
        F.greatest(F.lit(0), F.lit(100) - F.coalesce("lost", F.lit(0))).cast("int").alias("score"),
    )
    rank = F.dense_rank().over(Window.partitionBy("cluster").orderBy(F.desc("score")))
    return scored.withColumn("rank", rank.cast("int"))
