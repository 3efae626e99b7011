"""Log analysis: de-duplication, parsing, error classification and error reports.

Shipped events arrive more than once (duplicate and re-delivered copies share an
``event_id`` and differ only in ``ingested_at``), so every operator here first
reduces its input to one row per event, projecting only the columns it needs so
the de-duplicating shuffle carries as little as possible. Rows that a filter
leaves out pass it without their columns: which copy came first decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.functions.errors import (
    ERROR_DICTIONARY,
    SYMPTOM_RULES,
    UNKNOWN_CODE,
    error_category,
    error_code,
    error_fix,
    error_root_cause,
)
from clusterlens.functions.text import first_word, is_error_level
from clusterlens.functions.time import seconds_between, utc_day, utc_hour, utc_minute
from clusterlens.operators.selection import exact_percentiles
from clusterlens.operators.sequences import with_positions
from clusterlens.session import written

EVENT_COLUMNS = ["event_id", "ts", "host", "component", "level", "principal", "kvno", "flow_id", "message"]


# --------------------------------------------------------------------------- events


def distinct_events(service_logs: DataFrame, columns: Sequence[str | Column] | None = None,
                    where: Column | None = None) -> DataFrame:
    """One row per ``event_id``: the first delivered copy (smallest ``ingested_at``).

    Only ``columns`` (default: all event columns) travel through the shuffle,
    and ``min_by`` combines copies map-side before it. A column may be an
    expression with an alias, so that a code or a length travels instead of the
    message it comes from. With ``where``, only events whose first copy
    satisfies it are returned, and other rows carry no columns along.
    """
    cols = [c for c in (columns or EVENT_COLUMNS) if isinstance(c, Column) or (c != "event_id" and c in service_logs.columns)]
    flag = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    event = F.when(flag, F.struct(*cols, F.lit(True).alias("_counts")))
    rows = service_logs.select("event_id", "ingested_at", event.alias("_e"))
    first = rows.groupBy("event_id").agg(F.min_by("_e", "ingested_at").alias("_e"))
    return first.where("_e._counts").select("event_id", "_e.*").drop("_counts")


def error_events(service_logs: DataFrame, columns: Sequence[str | Column] | None = None) -> DataFrame:
    """Distinct events whose level is ERROR or FATAL (trimmed, any case)."""
    return distinct_events(service_logs, columns, where=is_error_level(F.col("level")))


def classify_errors(service_logs: DataFrame, keep_message: bool = False,
                    dictionary: Sequence[tuple] = ERROR_DICTIONARY) -> DataFrame:
    """Every error event with exactly one code from the dictionary, else UNKNOWN.

    The dictionary is compiled into a CASE expression, so this is a scan, a
    filter and the de-duplicating shuffle; nothing else. Messages stay behind
    unless ``keep_message`` asks for them.
    """
    code = error_code(F.col("message"), dictionary).alias("error_code")
    ev = error_events(service_logs, ["ts", "host", "component", "principal", code, *["message"] * keep_message])
    out = ev.withColumn("category", error_category(F.col("error_code"), dictionary))
    keep = ["event_id", "ts", "host", "component", "principal", "error_code", "category"]
    return out.select(*keep, "message") if keep_message else out.select(*keep)


def explain_errors(classified: DataFrame, dictionary: Sequence[tuple] = ERROR_DICTIONARY) -> DataFrame:
    """Root cause and fix for each classified error; UNKNOWN stays with NULLs."""
    return classified.select(
        "event_id",
        "error_code",
        "category",
        error_root_cause(F.col("error_code"), dictionary).alias("root_cause"),
        error_fix(F.col("error_code"), dictionary).alias("fix"),
    )


def top_problems(classified: DataFrame, by: str = "component", k: int = 50, count_name: str = "errors") -> DataFrame:
    """The ``k`` most frequent codes per group with host spread and first and last sighting.

    Aggregation is partial (map-side), so the window only sees one row per
    (group, code).
    """
    agg = classified.groupBy(by, "error_code").agg(
        F.count("*").alias(count_name),
        F.count_distinct("host").alias("hosts"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    rank = F.row_number().over(Window.partitionBy(by).orderBy(F.desc(count_name), "error_code"))
    return agg.withColumn("rank", rank).where(F.col("rank") <= k)


def root_cause_tree(classified: DataFrame) -> DataFrame:
    """Error counts at every node of category > code > component, with share of all errors.

    Without errors there is only the total, 0, with no share.
    """
    labels = ["category", "error_code", "component"]
    leaves = classified.groupBy(*labels).agg(F.count("*").alias("n"))
    # A row that counts nothing brings out the total of an empty table.
    nothing = classified.sparkSession.range(1).select(*(F.lit(None).cast("string").alias(c) for c in labels), F.lit(0).cast("bigint").alias("n"))
    agg = leaves.unionByName(nothing).rollup(*labels).agg(F.sum("n").alias("errors"), F.grouping_id().alias("gid"))
    agg = agg.where((F.col("errors") > 0) | (F.col("gid") == 7))
    level = F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    total = F.sum(F.when(F.col("gid") == 7, F.col("errors"))).over(Window.partitionBy())
    return agg.select(
        level.alias("node_level"), "category", "error_code", "component", "errors", F.try_divide("errors", total).alias("share")
    )


def match_symptoms(classified: DataFrame, rules: Sequence[tuple] = SYMPTOM_RULES) -> DataFrame:
    """Per host, diagnosis rules whose symptom codes were all observed (relational division).

    The rule list is short and fixed: each observed (host, code) row is expanded
    to the rules containing the code, then counted against the rule's size.
    """
    observed = classified.select("host", "error_code").distinct()
    hits = F.array(
        *[
            F.when(
                F.col("error_code").isin(*symptoms),
                F.struct(F.lit(rid).alias("rule_id"), F.lit(cause).alias("root_cause"), F.lit(len(symptoms)).alias("symptoms")),
            )
            for rid, symptoms, cause in rules
        ]
    )
    per_rule = (
        observed.select("host", F.explode(hits).alias("r"))
        .where(F.col("r").isNotNull())
        .groupBy("host", "r.rule_id", "r.root_cause", "r.symptoms")
        .agg(F.count("*").alias("seen"))
        .where(F.col("seen") == F.col("symptoms"))
    )
    rank = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("symptoms"), "rule_id"))
    return per_rule.select(
        "host", F.col("rule_id").cast("int"), "root_cause", F.col("symptoms").cast("int"), rank.alias("rank")
    )


def search_logs(service_logs: DataFrame, include: str, before: int = 2, after: int = 2,
                keys: Sequence[str] = ("host", "component"), exclude: str | None = None) -> DataFrame:
    """Fleet-wide grep: matching events plus ``before``/``after`` events of context.

    A match contains ``include`` and not ``exclude`` (both without case).
    Events are ranked per (host, component) by (ts, event_id) in time chunks, so
    a busy host never sits in one task. Matches expand to the positions of their
    context rows, which are then picked with an equi-join on (key, position).
    Until then only a flag stands for each message; messages are fetched for
    the rows of the result.
    """
    keys = list(keys)
    hit = F.lower("message").contains(include.lower())
    if exclude:
        hit = hit & ~F.lower("message").contains(exclude.lower())
    ev = distinct_events(service_logs, [*keys, "ts", "ingested_at", hit.alias("is_match")])
    positioned = with_positions(ev, keys, ["ts", "event_id"])
    targets = (
        positioned.where("is_match")
        .select(*keys, F.explode(F.sequence(F.col("_pos") - before, F.col("_pos") + after)).alias("_pos"))
        .distinct()
    )
    found = positioned.join(targets, [*keys, "_pos"], "left_semi").select("event_id", *keys, "ts", "ingested_at", "is_match")
    # Exact copies of an event have the same delivery time too.
    messages = service_logs.select("event_id", "ingested_at", "message").join(found, ["event_id", "ingested_at"])
    return messages.dropDuplicates(["event_id"]).select("event_id", *keys, "ts", "is_match", "message")


def message_template(message: Column) -> Column:
    """First line, lower-cased, digit runs as ``#``, white-space runs as one space, trimmed."""
    first = F.regexp_extract(message, r"^([^\r\n]*)", 1)
    masked = F.regexp_replace(F.lower(first), r"[0-9]+", "#")
    return F.trim(F.regexp_replace(masked, r"\s+", " "))


def message_templates(service_logs: DataFrame) -> DataFrame:
    """Error message templates with events, hosts and time range."""
    ev = error_events(service_logs, ["event_id", "ts", "host", "message"])
    return (
        ev.withColumn("template", message_template(F.col("message")))
        .groupBy("template")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("host").alias("hosts"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )


def error_examples_sample(classified_with_message: DataFrame, k: int = 5, seed: int = 17) -> DataFrame:
    """``min(k, n)`` random example events per error code.

    The random order is a seeded hash of ``event_id``: every event is equally
    likely and a retried task picks the same rows. ``row_number() <= k`` lets
    Spark keep only k rows per code in each partition before the shuffle.
    """
    ev = classified_with_message.withColumn("_r", F.xxhash64(F.col("event_id"), F.lit(seed)))
    rank = F.row_number().over(Window.partitionBy("error_code").orderBy("_r", "event_id"))
    return ev.withColumn("_k", rank).where(F.col("_k") <= k).select("error_code", "event_id", "ts", "host", "message")


def error_cooccurrence(classified: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """Pairs of codes that strike the same host in the same UTC hour, with lift.

    A cell's codes come from the fixed dictionary, so each cell expands to at
    most the fixed list of code pairs; no pairs are generated from data.
    """
    codes = sorted(list(codes or [e[0] for e in ERROR_DICTIONARY] + [UNKNOWN_CODE]))
    cells = classified.select("host", utc_hour(F.col("ts")).alias("hour"), "error_code").distinct()
    per_cell = cells.groupBy("host", "hour").agg(F.collect_set("error_code").alias("codes"))
    pairs = [(a, b) for i, a in enumerate(codes) for b in codes[i + 1:]]
    present = F.array(
        *[
            F.when(
                F.array_contains("codes", a) & F.array_contains("codes", b),
                F.struct(F.lit(a).alias("code_a"), F.lit(b).alias("code_b")),
            )
            for a, b in pairs
        ]
    )
    together = (
        per_cell.select("host", F.explode(present).alias("p"))
        .where(F.col("p").isNotNull())
        .groupBy("p.code_a", "p.code_b")
        .agg(F.count("*").alias("cells"), F.count_distinct("host").alias("hosts"))
    )
    per_code = cells.groupBy("error_code").agg(F.count("*").alias("n"))
    # The number of cells is a scalar subquery, evaluated once and inlined.
    all_cells = per_cell.agg(F.count("*")).scalar()
    a = per_code.select(F.col("error_code").alias("code_a"), F.col("n").alias("cells_a"))
    b = per_code.select(F.col("error_code").alias("code_b"), F.col("n").alias("cells_b"))
    out = together.join(a, "code_a").join(b, "code_b").withColumn("all_cells", all_cells)
    return out.select(
        "code_a",
        "code_b",
        "cells",
        "hosts",
        "cells_a",
        "cells_b",
        (F.col("cells") * F.col("all_cells") / (F.col("cells_a") * F.col("cells_b"))).alias("lift"),
    )


def late_arrival_profile(service_logs: DataFrame) -> DataFrame:
    """Per component, delivery delay percentiles (nearest rank), worst delay, late and re-delivered counts."""
    first = F.min_by(F.struct("component", "ts"), "ingested_at")
    per_event = service_logs.groupBy("event_id").agg(
        first["component"].alias("component"),
        first["ts"].alias("ts"),
        F.min("ingested_at").alias("first_in"),
        F.count_distinct("ingested_at").alias("copies"),
    )
    delay = seconds_between(F.col("ts"), F.col("first_in"))
    staged = written(per_event.select("component", delay.alias("d"), "copies"), "delivery_delays")
    counts = staged.groupBy("component").agg(
        F.count("*").alias("events"),
        F.max("d").alias("max_delay_s"),
        F.count_if(F.col("d") > 3600).alias("over_1h"),
        F.count_if(F.col("copies") > 1).alias("redelivered"),
    )
    delays = exact_percentiles(staged, "component", "d", {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}, interpolate=False)
    return counts.join(delays, "component").select("component", "events", "p50_s", "p95_s", "p99_s", "max_delay_s", "over_1h", "redelivered")


def kdc_request_rate(service_logs: DataFrame, component: str = "kdc") -> DataFrame:
    """Per KDC host and UTC minute: requests, replies, failures and all events."""
    step = first_word(F.col("message")).alias("step")
    ev = distinct_events(service_logs, ["host", "ts", "level", step], where=F.col("component") == component)
    return (
        ev.select("host", utc_minute(F.col("ts")).alias("minute"), "step", is_error_level(F.col("level")).alias("err"))
        .groupBy("host", "minute")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("step") == "AS_REQ").alias("as_req"),
            F.count_if(F.col("step") == "TGS_REQ").alias("tgs_req"),
            F.count_if(F.col("step").isin("AS_REP", "TGS_REP")).alias("replies"),
            F.count_if("err").alias("failures"),
        )
    )


def kdc_outages(service_logs: DataFrame, hosts: DataFrame, least_requests: int = 3, least_s: float = 60.0) -> DataFrame:
    """Periods in which requests reached a cluster's KDCs and none of them replied.

    A refused request (an error event) counts as a reply. Between two replies
    of a cluster the number of replies so far stays the same, so requests and
    the reply that ends their wait meet in one group by that number. It is
    counted within each hour and carried over from hour to hour.
    """
    step = first_word(F.col("message")).alias("step")
    ev = distinct_events(service_logs, ["host", "ts", "level", step], where=F.col("component") == "kdc")
    ev = ev.where(F.col("step").isin("AS_REQ", "TGS_REQ", "AS_REP", "TGS_REP")).join(hosts.select("host", "cluster"), "host", "left")
    reply = F.col("step").isin("AS_REP", "TGS_REP") | is_error_level(F.col("level"))
    ev = ev.select("cluster", "host", "ts", "event_id", reply.alias("reply"), utc_hour(F.col("ts")).alias("hour"))
    in_hour = Window.partitionBy("cluster", "hour").orderBy("ts", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("cluster").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = ev.groupBy("cluster", "hour").agg(F.count_if("reply").alias("n"))
    hours = hours.select(F.col("cluster").alias("of"), F.col("hour").alias("at"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counted = ev.withColumn("seen", F.coalesce(F.count_if("reply").over(in_hour), F.lit(0)))
    counted = counted.join(hours, F.col("cluster").eqNullSafe(F.col("of")) & (F.col("hour") == F.col("at")))
    request_ts = F.when(~F.col("reply"), F.col("ts"))
    gaps = counted.groupBy("cluster", (F.col("before") + F.col("seen")).alias("replies")).agg(
        F.min(request_ts).alias("started_at"),
        F.max(request_ts).alias("last_request"),
        F.min(F.when(F.col("reply"), F.col("ts"))).alias("ended_at"),
        F.count_if(~F.col("reply")).alias("requests"),
        F.count_distinct(F.when(~F.col("reply"), F.col("host"))).alias("kdcs"),
    )
    lasted = seconds_between(F.col("started_at"), F.coalesce("ended_at", "last_request"))
    return gaps.where((F.col("requests") >= least_requests) & (lasted >= least_s)).select(
        "cluster", "started_at", "ended_at", "requests", "kdcs"
    )


#: Complaints about another host; the second group is its name.
COMPLAINT = r"(?i)(retrying\s+connection\s+to|slow\s+response\s+[0-9]+\s+ms\s+from)\s+([^:\s]+)"


def blamed_hosts(service_logs: DataFrame, classified: DataFrame, hosts: DataFrame) -> DataFrame:
    """Hosts that others report as slow or unreachable, with the errors they logged themselves.

    Only the kind of complaint and the blamed name leave the scan, not the message.
    """
    message = F.col("message")
    retry = F.lower(F.regexp_extract(message, COMPLAINT, 1)).startswith("retrying").alias("retry")
    blamed = F.lower(F.substring_index(F.regexp_extract(message, COMPLAINT, 2), ".", 1)).alias("blamed")
    complaints = distinct_events(service_logs, ["host", retry, blamed], where=message.rlike(COMPLAINT))
    per_host = complaints.where(F.lower("host") != F.col("blamed")).groupBy("blamed").agg(
        F.count_if("retry").alias("retries"), F.count_if(~F.col("retry")).alias("slow_responses"), F.count_distinct("host").alias("reporters")
    )
    own = classified.groupBy(F.col("host").alias("blamed")).agg(F.count("*").alias("own_errors"))
    named = hosts.select(F.col("host").alias("blamed"), "cluster")
    return per_host.join(named, "blamed", "left").join(own, "blamed", "left").select(
        "blamed", "cluster", "retries", "slow_responses", "reporters", F.coalesce("own_errors", F.lit(0)).alias("own_errors")
    )


def top_failing_principals(classified: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` principals with most error events, with host and code spread.

    The final ranking is a distributed top-k (``orderBy().limit()``), so only k
    rows ever meet in one task.
    """
    ev = classified.where(F.col("principal").isNotNull())
    per_code = ev.groupBy("principal", "error_code").agg(F.count("*").alias("n"))
    per_principal = per_code.groupBy("principal").agg(
        F.sum("n").alias("errors"),
        F.count("*").cast("int").alias("codes"),
        F.min_by("error_code", F.struct((-F.col("n")).alias("neg"), F.col("error_code"))).alias("top_code"),
    )
    hosts = ev.groupBy("principal").agg(F.count_distinct("host").alias("hosts"))
    top = per_principal.join(hosts, "principal").orderBy(F.desc("errors"), "principal").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("errors"), "principal"))
    return top.select("principal", F.col("errors").cast("bigint"), "hosts", "codes", "top_code", rank.alias("rank"))


def stack_trace_signatures(classified_with_message: DataFrame) -> DataFrame:
    """Error events grouped by (code, first stack frame) with depth of the deepest trace."""
    lines = F.transform(F.split("message", r"\r?\n|\r"), lambda s: F.regexp_replace(s, r"^\s+|\s+$", ""))
    frames = F.filter(lines, lambda s: s.startswith("at "))
    staged = classified_with_message.select("error_code", "host", frames.alias("frames")).where(F.size("frames") > 0)
    return staged.groupBy("error_code", F.col("frames")[0].alias("signature")).agg(
        F.count("*").alias("events"),
        F.count_distinct("host").alias("hosts"),
        F.max(F.size("frames")).cast("int").alias("max_depth"),
    )


def skew_error_correlation(classified: DataFrame, skew: DataFrame) -> DataFrame:
    """Error profile by clock-skew class of the host (skewed, ok, unknown, unlisted)."""
    cls = skew.select("host", F.col("status").alias("skew_class"))
    per_class = cls.groupBy("skew_class").agg(F.count("*").alias("hosts_in_class"))
    ev = classified.select("host", "error_code").join(cls, "host", "left").select(
        "host", "error_code", F.coalesce("skew_class", F.lit("unlisted")).alias("skew_class")
    )
    agg = ev.groupBy("skew_class", "error_code").agg(F.count("*").alias("errors"), F.count_distinct("host").alias("hosts_with"))
    out = agg.join(per_class, "skew_class", "left")
    return out.select(
        "skew_class", "error_code", "errors", "hosts_with", "hosts_in_class", (F.col("errors") / F.col("hosts_in_class")).alias("errors_per_host")
    )


def kvno_mismatch_errors(findings: DataFrame, classified: DataFrame) -> DataFrame:
    """Keytab KVNO findings with the credential errors their host logged."""
    cred = classified.where(F.col("error_code").isin("NO_CREDS", "KVNO", "PREAUTH")).groupBy("host").agg(
        F.count_if(F.col("error_code") == "KVNO").alias("kvno_errors"),
        F.count("*").alias("cred_errors"),
        F.max("ts").alias("last_error"),
    )
    return findings.select("host", "path", "principal", "status").join(cred, "host", "left").select(
        "host",
        "path",
        "principal",
        "status",
        F.coalesce("kvno_errors", F.lit(0)).cast("bigint").alias("kvno_errors"),
        F.coalesce("cred_errors", F.lit(0)).cast("bigint").alias("cred_errors"),
        "last_error",
    )


def log_volume_daily(service_logs: DataFrame) -> DataFrame:
    """Events, bytes and errors per host and UTC day, with the host's share of the day."""
    ev = distinct_events(service_logs, ["host", "ts", "level", F.octet_length("message").alias("bytes")])
    agg = ev.groupBy("host", utc_day(F.col("ts")).alias("day")).agg(
        F.count("*").alias("events"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count_if(is_error_level(F.col("level"))).alias("errors"),
    )
    # Day totals are a second aggregate joined back on day (one row per day),
    # so no task ever holds all hosts of a day.
    totals = agg.groupBy("day").agg(F.sum("events").alias("_day_events"))
    return agg.join(totals, "day").select(
        "host", "day", "events", "bytes", "errors", (F.col("events") / F.col("_day_events")).alias("share")
    )


# --------------------------------------------------------------------------- authentication exchanges

AUTH_STEPS = ["AS_REQ", "AS_REP", "TGS_REQ", "TGS_REP", "AP_REQ", "AP_REP"]


def flow_step_times(service_logs: DataFrame) -> DataFrame:
    """Per flow: earliest time of each step and the number of steps reached in order.

    ``reached`` is k when steps 1..k all occur with non-decreasing first times.
    """
    step = first_word(F.col("message")).alias("step")
    ev = distinct_events(service_logs, ["flow_id", "ts", step], where=F.col("flow_id").isNotNull())
    staged = ev.where(F.col("step").isin(*AUTH_STEPS))
    per_flow = staged.groupBy("flow_id").agg(
        *[F.min(F.when(F.col("step") == s, F.col("ts"))).alias(f"t{i + 1}") for i, s in enumerate(AUTH_STEPS)]
    )
    reached = F.lit(0)
    ok = F.col("t1").isNotNull()
    conds = [ok]
    for k in range(2, len(AUTH_STEPS) + 1):
        ok = ok & F.col(f"t{k}").isNotNull() & (F.col(f"t{k}") >= F.col(f"t{k - 1}"))
        conds.append(ok)
    for c in conds:
        reached = reached + F.coalesce(c.cast("int"), F.lit(0))
    return per_flow.withColumn("reached", reached)


def auth_funnel(service_logs: DataFrame) -> DataFrame:
    """Flows reaching each of the six Kerberos steps and the drop-off between steps."""
    flows = flow_step_times(service_logs)
    counts = flows.agg(*[F.count_if(F.col("reached") >= k).alias(f"s{k}") for k in range(1, 7)])
    rows = F.array(
        *[
            F.struct(
                F.lit(k).alias("step_no"),
                F.lit(AUTH_STEPS[k - 1]).alias("step"),
                F.col(f"s{k}").alias("flows"),
                (F.col(f"s{k - 1}") - F.col(f"s{k}") if k > 1 else F.lit(0).cast("bigint")).alias("drop_off"),
            )
            for k in range(1, 7)
        ]
    )
    return counts.select(F.inline(rows))


def auth_flow_latency(service_logs: DataFrame) -> DataFrame:
    """Daily latency from AS_REQ to AP_REP of completed exchanges: count, median, p95, max."""
    done = flow_step_times(service_logs).where(F.col("reached") == 6)
    lat = done.select(utc_day(F.col("t1")).alias("day"), seconds_between(F.col("t1"), F.col("t6")).alias("latency_s"))
    lat = written(lat, "flow_latencies")
    days = lat.groupBy("day").agg(F.count("*").alias("flows"), F.max("latency_s").alias("max_s"))
    found = days.join(exact_percentiles(lat, "day", "latency_s", {"median_s": 0.5, "p95_s": 0.95}), "day")
    return found.select("day", "flows", "median_s", "p95_s", "max_s")


def realm_auth_failures(classified_with_message: DataFrame, trust: DataFrame) -> DataFrame:
    """Cross-realm referral failures per realm pair, checked against the trust graph."""
    pattern = r"(?i)referral failed from (\S+) to (\S+)"
    staged = classified_with_message.where(F.col("error_code") == "TRUST").select(
        "host",
        F.upper(F.regexp_extract("message", pattern, 1)).alias("src_realm"),
        F.upper(F.regexp_extract("message", pattern, 2)).alias("dst_realm"),
    ).where(F.col("src_realm") != "")
    agg = staged.groupBy("src_realm", "dst_realm").agg(F.count("*").alias("failures"), F.count_distinct("host").alias("hosts"))
    return agg.join(trust.select("src_realm", "dst_realm", "hops"), ["src_realm", "dst_realm"], "left").select(
        "src_realm", "dst_realm", "failures", "hosts", F.col("hops").cast("int")
    )


# --------------------------------------------------------------------------- raw log lines

#: Fleet log layouts: ``YYYY-MM-DD HH:MM:SS,mmm LEVEL [component] text`` and
#: ``YYYY-MM-DDTHH:MM:SSZ level component: text``.
CLASSIC_LAYOUT = r"(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) (\S+) \[([^\]\s]+)\] (.*)\z"
ISO_LAYOUT = r"(?s)^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})Z (\S+) ([^\s:]+): (.*)\z"


def parse_log_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse raw ``(host, path, line_no, line)`` rows by the fleet layouts; columns in ``keep`` stay.

    Lines that match neither layout (stack frames, blanks, junk) stay with
    ``parsed = false`` and NULL fields; one trailing carriage return is dropped.
    Times are read as UTC whatever the session time zone is.
    """
    line = F.regexp_replace("line", r"\r\z", "")
    own = ["host", "path", "line_no", *keep]
    # In steps, so that each pattern is tried once for a line and not again for every column that depends on it.
    staged = lines.select(*own, line.alias("l"))
    staged = staged.select(*own, "l", F.col("l").rlike(CLASSIC_LAYOUT).alias("classic"))
    staged = staged.select(*own, "l", "classic", (~F.col("classic") & F.col("l").rlike(ISO_LAYOUT)).alias("iso"))

    def field(i: int) -> Column:
        return F.when(F.col("classic"), F.regexp_extract("l", CLASSIC_LAYOUT, i)).when(F.col("iso"), F.regexp_extract("l", ISO_LAYOUT, i))

    def ts_of(fmt: str) -> Column:
        return F.try_to_timestamp(F.concat("time", F.lit(" +0000")), F.lit(fmt + " Z"))

    staged = staged.select("*", field(1).alias("time"))
    ts = F.when(F.col("classic"), ts_of("yyyy-MM-dd HH:mm:ss,SSS")).when(F.col("iso"), ts_of("yyyy-MM-dd'T'HH:mm:ss"))
    staged = staged.select("*", ts.alias("ts"))
    parsed = F.col("ts").isNotNull()
    return staged.select(
        "host",
        "path",
        "line_no",
        parsed.alias("parsed"),
        "ts",
        F.when(parsed, F.upper(field(2))).alias("level"),
        F.when(parsed, field(3)).alias("component"),
        F.when(parsed, field(4)).alias("message"),
        *keep,
    )


def parse_logs(raw: DataFrame, pattern: str, fields: Sequence[tuple[str, str]], column: str = "line") -> DataFrame:
    """Regex groups of ``column`` as typed columns.

    ``fields`` lists (name, Spark type) for groups 1..n. Lines that do not match
    stay, with ``parsed = false`` and NULL fields; values that do not convert
    become NULL instead of failing the job.
    """
    matched = F.col(column).rlike(pattern)
    cols = [
        F.when(matched, F.regexp_extract(column, pattern, i + 1).try_cast(dtype)).alias(name)
        for i, (name, dtype) in enumerate(fields)
    ]
    return raw.select("*", matched.alias("parsed"), *cols)


def classify_parsed_lines(parsed_lines: DataFrame, dictionary: Sequence[tuple] = ERROR_DICTIONARY) -> DataFrame:
    """Parsed error lines (ERROR or FATAL) with code, category, root cause and fix."""
    err = parsed_lines.where(F.col("parsed") & F.col("level").isin("ERROR", "FATAL"))
    code = error_code(F.col("message"), dictionary)
    return err.withColumn("error_code", code).select(
        "host",
        "path",
        "line_no",
        "ts",
        "component",
        "error_code",
        error_category(F.col("error_code"), dictionary).alias("category"),
        error_root_cause(F.col("error_code"), dictionary).alias("root_cause"),
        error_fix(F.col("error_code"), dictionary).alias("fix"),
        "message",
    )
