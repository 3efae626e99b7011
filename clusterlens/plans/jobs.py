"""Whole jobs: read inputs, run operators, write result tables.

Every job writes each output as a new version folder through Spark's file
commit protocol, and readers take the newest committed version. A stopped run
therefore leaves the previous version in place, a rerun adds a complete new
version instead of duplicating rows, and no job ever deletes earlier output.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.functions.time import ts_lit, utc_day, utc_hour
from clusterlens.operators import audits, diagnostics, fleet, logs
from clusterlens.operators.graph import cut
from clusterlens.sources.logfiles import read_log_files

PARSED_COLUMNS = ["host", "path", "line_no", "parsed", "ts", "level", "component", "message"]


# --------------------------------------------------------------------------- raw logs


def ingest_logs(spark: SparkSession, log_root: str, out: str) -> dict[str, str]:
    """Parse every line of the log files below ``log_root`` in one pass.

    Lines land in ``{out}/lines`` partitioned by ``kind`` and UTC event
    ``day``: parsed lines under ``kind=events/day=...``, lines that match no
    layout in the quarantine folder ``kind=quarantine``. Each (host, path) is
    read from one file only, so a log delivered twice is not counted twice.
    Lines are written by the tasks that read them, sorted by partition inside
    each task (one open file at a time): rotated log files cover a day or two,
    so this needs no shuffle of the lines and no task ever holds a whole day.
    Each run writes a new committed version of the table.
    """
    parsed = logs.parse_log_lines(read_log_files(spark, log_root))
    staged = parsed.withColumn("kind", F.when(F.col("parsed"), "events").otherwise("quarantine")).withColumn(
        "day", utc_day(F.col("ts"))
    )
    version = write_version(staged.sortWithinPartitions("kind", "day").write.partitionBy("kind", "day"), f"{out}/lines")
    return {"events": f"{version}/kind=events", "quarantine": f"{version}/kind=quarantine"}


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The structured log table written by :func:`ingest_logs` (parsed and quarantined lines)."""
    return spark.read.parquet(latest_version(spark, f"{out}/lines")).select(*PARSED_COLUMNS)


def run_diagnosis(spark: SparkSession, log_root: str, out: str, k: int = 50) -> str:
    """Raw logs to a ranked error report.

    Writes the parsed and quarantined lines as :func:`ingest_logs`,
    ``{out}/errors`` (classified error lines with root cause and fix) and
    ``{out}/report`` (top ``k`` codes per component). Returns the report path.
    """
    ingest_logs(spark, log_root, out)
    parsed = read_ingested(spark, out)
    errors = logs.classify_parsed_lines(parsed)
    classified = spark.read.parquet(write_version(errors.write, f"{out}/errors"))
    ranked = logs.top_problems(classified, "component", k, count_name="lines")
    report = ranked.join(
        classified.select("error_code", "category").distinct(), "error_code", "left"
    ).select("component", "error_code", "category", "lines", "hosts", "first_seen", "last_seen", F.col("rank").cast("int"))
    return write_version(report.write, f"{out}/report")


# --------------------------------------------------------------------------- audits


def run_kvno_audit(spark: SparkSession, keytab_entries: DataFrame, principal_keys: DataFrame, as_of, out: str) -> str:
    """Write every keytab whose key version does not match the primary KDC."""
    findings = audits.audit_kvno(keytab_entries, principal_keys, as_of).where(F.col("status") != "ok")
    return write_version(findings.write, out)


def run_fleet_audit(spark: SparkSession, tables: dict[str, DataFrame], as_of, out: str) -> dict[str, str]:
    """Nightly audit: all findings (``{out}/findings``, stamped with ``as_of``) and
    each host's health score and rank in its cluster (``{out}/scorecard``)."""
    findings = fleet.fleet_doctor(
        tables["hosts"], tables["keytab_entries"], tables["principal_keys"], tables["config_entries"],
        tables["query_runs"], as_of,
    )
    found = write_version(findings.withColumn("as_of", ts_lit(as_of)).write, f"{out}/findings")
    written = spark.read.parquet(found)
    score = write_version(fleet.health_scorecard(tables["hosts"], written).write, f"{out}/scorecard")
    return {"findings": found, "scorecard": score}


def run_result_regression(spark: SparkSession, query_results: DataFrame, out: str) -> dict[str, str]:
    """Write the rows that an upgrade changed (``{out}/differences``) and, for each
    regression query, ``pass`` if it has none, else ``fail`` (``{out}/verdicts``)."""
    found = write_version(diagnostics.result_regressions(query_results).write, f"{out}/differences")
    checks = query_results.where(F.col("side").isin("before", "after")).select("check_id", F.lit(False).alias("differs"))
    differing = spark.read.parquet(found).select("check_id", F.lit(True).alias("differs"))
    verdict = F.when(F.max("differs"), "fail").otherwise("pass").alias("verdict")
    verdicts = write_version(checks.unionByName(differing).groupBy("check_id").agg(verdict).write, f"{out}/verdicts")
    return {"differences": found, "verdicts": verdicts}


def run_failover_check(spark: SparkSession, keytab_entries: DataFrame, principal_keys: DataFrame, hosts: DataFrame, as_of,
                       out: str) -> dict[str, str]:
    """Write the keytabs that would stop working if a replica KDC took over (``{out}/breaking``),
    and their number for each replica and cluster (``{out}/summary``)."""
    statuses = cut(audits.keytabs_after_failover(keytab_entries, principal_keys, as_of, audits.kdc_names(principal_keys)))
    breaks = F.col("status") != "ok"
    breaking = write_version(statuses.where(breaks).write, f"{out}/breaking")
    summary = statuses.join(hosts.select("host", "cluster"), "host", "left").groupBy("replica", "cluster").agg(
        F.count("*").alias("keytabs"),
        F.count_if(F.col("status") == "not_in_kdc").alias("lost"),
        F.count_if(F.col("status") == "stale").alias("stale"),
        F.count_if(F.col("status") == "ahead").alias("ahead"),
        F.count_distinct(F.when(breaks, F.col("host"))).alias("hosts_hit"),
    )
    return {"breaking": breaking, "summary": write_version(summary.write, f"{out}/summary")}


def add_cases(spark: SparkSession, cases: DataFrame, root: str) -> DataFrame:
    """Add the cases that the library at ``root`` doesn't hold yet, and return the whole library.

    Each run appends one committed folder. Cases already held keep their first
    version, so that a rerun adds nothing.
    """
    held = committed_versions(spark, root)
    if held:
        cases = cases.join(spark.read.parquet(*held.values()).select("incident_id"), "incident_id", "left_anti").select(*cases.columns)
    write_version(cases.write, root)
    return spark.read.parquet(*committed_versions(spark, root).values())


HISTORY_KEY = ["check", "host", "subject"]


def merge_findings_history(spark: SparkSession, history: DataFrame | None, findings: DataFrame, as_of) -> DataFrame:
    """New state of the findings history after one nightly run.

    New findings open (``first_seen = as_of``), recurring ones are refreshed
    (``last_seen``, current status, ``runs`` + 1), and open findings missing
    from this run close (``closed_at = as_of``). A finding that comes back
    after closing opens again. Merging the same run twice changes nothing.
    """
    now = ts_lit(as_of)
    cur = findings.select(*HISTORY_KEY, "status").distinct().withColumn("_seen", F.lit(True))
    if history is None:
        return cur.select(
            *HISTORY_KEY,
            "status",
            now.alias("first_seen"),
            now.alias("last_seen"),
            F.lit(None).cast("timestamp").alias("closed_at"),
            F.lit(1).alias("runs"),
        )
    h = history.alias("h")
    j = h.join(cur.alias("c"), HISTORY_KEY, "full_outer")
    seen = F.col("c._seen").isNotNull()
    known = F.col("h.first_seen").isNotNull()
    already = known & (F.col("h.last_seen") >= now)
    reopened = seen & known & F.col("h.closed_at").isNotNull() & (F.col("h.closed_at") <= now)
    return j.select(
        *HISTORY_KEY,
        F.coalesce(F.col("c.status"), F.col("h.status")).alias("status"),
        F.when(~known | reopened, now).otherwise(F.col("h.first_seen")).alias("first_seen"),
        F.when(seen, F.greatest(now, F.coalesce(F.col("h.last_seen"), now))).otherwise(F.col("h.last_seen")).alias("last_seen"),
        F.when(seen, F.lit(None).cast("timestamp"))
        .when(F.col("h.closed_at").isNotNull(), F.col("h.closed_at"))
        .when(known & (F.col("h.last_seen") < now), now)
        .alias("closed_at"),
        F.when(already, F.col("h.runs"))
        .when(seen, F.coalesce(F.col("h.runs"), F.lit(0)) + 1)
        .otherwise(F.col("h.runs"))
        .cast("int")
        .alias("runs"),
    )


def write_findings_history(spark: SparkSession, root: str, findings: DataFrame, as_of) -> str:
    """Merge one run's findings into the history kept under ``root``.

    Each run writes a complete new version folder; a version counts once
    Spark's commit has marked it complete, so a stopped run leaves the previous
    version current. Rerunning an already merged ``as_of`` changes nothing.
    """
    tag = _version_tag(as_of)
    versions = committed_versions(spark, root)
    if tag in versions:
        return versions[tag]
    earlier = [t for t in versions if t < tag]
    history = spark.read.parquet(versions[max(earlier)]) if earlier else None
    out = attempt_path(root, tag)
    merge_findings_history(spark, history, findings, as_of).write.parquet(out)
    return out


def read_findings_history(spark: SparkSession, root: str) -> DataFrame:
    versions = committed_versions(spark, root)
    return spark.read.parquet(versions[max(versions)])


def _version_tag(as_of) -> str:
    return str(as_of).replace(" ", "T").replace(":", "").replace("-", "")


# --------------------------------------------------------------------------- versioned folders


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_version(writer, root: str) -> str:
    """Write a new version below ``root`` (tagged with the current UTC time) and return its folder."""
    tag = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = attempt_path(root, tag)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, root: str) -> str:
    """Folder of the newest committed version below ``root``."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version below {root}")
    return versions[max(versions)]


def attempt_path(root: str, tag: str) -> str:
    """A fresh folder for one attempt at writing version ``tag``."""
    return f"{root}/v_{tag}_{uuid.uuid4().hex[:12]}"


def committed_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """Version tag -> folder, for attempts that Spark committed (``_SUCCESS`` present).

    Only metadata is listed; leftovers of stopped attempts are ignored.
    """
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return {}
    found: dict[str, str] = {}
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("v_")):
            continue
        marker, _ = _fs(spark, f"{status.getPath().toString()}/_SUCCESS")
        if fs.exists(marker):
            tag = name[2:].rsplit("_", 1)[0]
            found.setdefault(tag, status.getPath().toString())
    return found


# --------------------------------------------------------------------------- event table

EVENT_TABLE = """event_id bigint, ts timestamp, host string, component string, level string, principal string, kvno int,
    flow_id bigint, message string, ingested_at timestamp, hour string"""


def append_deliveries(batch: DataFrame, table: str) -> None:
    """Append a batch of shipped events to the Parquet table at ``table``, partitioned by hour of the event.

    Copies within the batch are dropped first. A batch that is appended again,
    whole or after it was stopped half-way, repeats deliveries that
    :func:`read_event_table` counts once.
    """
    hour = F.date_format(utc_hour(F.col("ts")), "yyyy-MM-dd-HH")
    rows = batch.select(*logs.EVENT_COLUMNS, "ingested_at", hour.alias("hour")).dropDuplicates(["event_id", "ingested_at"])
    rows.write.mode("append").partitionBy("hour").parquet(table)


def read_event_table(spark: SparkSession, table: str) -> DataFrame:
    """The current row of each event: values of its first delivery, and how many ``deliveries`` there were.

    A filter on ``hour`` reads only that partition; all copies of an event share it.
    """
    first = F.min_by(F.struct(*logs.EVENT_COLUMNS[1:]), "ingested_at").alias("first")
    events = spark.read.schema(EVENT_TABLE).parquet(table).groupBy("hour", "event_id").agg(
        first, F.min("ingested_at").alias("first_ingested_at"), F.count_distinct("ingested_at").cast("int").alias("deliveries")
    )
    return events.select("event_id", "first.*", "first_ingested_at", "deliveries", "hour")
