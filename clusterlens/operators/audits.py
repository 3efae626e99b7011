"""Fleet audits: one status row per inventory item.

Every audit is a projection, a small aggregation or an equi-join, so each one
runs as a handful of stages whatever the fleet size. Policies, grants and other
fixed rule lists are compiled into column expressions instead of being joined,
so they never cause a shuffle. Audits keep passing rows with status ``ok`` and
report ``unknown`` when a needed input is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.functions.text import norm_name
from clusterlens.functions.time import seconds_between, ts_lit
from clusterlens.operators.sequences import as_of

PRIMARY_KDC = "kdc01"


def _latest_kvno(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current KVNO per ``keys``: the record with the latest changed_at, ties by highest kvno."""
    return records.groupBy(*keys).agg(
        F.max(F.struct("changed_at", "kvno"))["kvno"].alias("kvno")
    )


# --------------------------------------------------------------------------- hosts


def audit_clock_skew(hosts: DataFrame, max_skew_s: float = 300.0) -> DataFrame:
    """Hosts whose clock is more than ``max_skew_s`` seconds away from the KDC.

    Exactly ``max_skew_s`` passes; a NULL offset is ``unknown``.
    """
    offset = F.col("clock_offset_s").cast("double")
    status = (
        F.when(offset.isNull(), "unknown")
        .when(F.abs(offset) > F.lit(float(max_skew_s)), "skewed")
        .otherwise("ok")
    )
    return hosts.select("host", offset.alias("offset_s"), status.alias("status"))


def audit_dns(hosts: DataFrame) -> DataFrame:
    """Fully qualified name and agreeing forward and reverse DNS answers.

    Names compare lower-cased without one trailing dot, so case and a trailing
    dot never cause a finding. The first failing rule wins.
    """
    fqdn = norm_name(F.col("fqdn"))
    status = (
        F.when(~fqdn.contains("."), "not_fqdn")
        .when(F.col("forward_ip").isNull(), "no_forward")
        .when(F.col("reverse_name").isNull(), "no_reverse")
        .when(
            (F.col("forward_ip") != F.col("ip")) | (norm_name(F.col("reverse_name")) != fqdn),
            "mismatch",
        )
        .otherwise("ok")
    )
    return hosts.select("host", "fqdn", status.alias("status"))


#: Settings checked by default: (component, key, rule, expected). ``eq`` compares
#: without case; ``prefix`` accepts any of the comma-separated prefixes.
DEFAULT_CONFIG_POLICY = [
    ("krb5", "rdns", "eq", "false"),
    ("krb5", "dns_lookup_kdc", "eq", "false"),
    ("krb5", "udp_preference_limit", "eq", "1"),
    ("krb5", "default_ccache_name", "prefix", "file:,dir:,keyring:"),
    ("hadoop", "hadoop.security.authentication", "eq", "kerberos"),
    ("hive", "hive.server2.authentication", "eq", "kerberos"),
]


def _policy_passes(rule: str, expected: str, value: Column) -> Column:
    value = F.lower(value)
    if rule == "eq":
        return value == F.lit(expected.lower())
    if rule == "in":
        return value.isin(*[v.strip().lower() for v in expected.split(",")])
    if rule == "prefix":
        parts = [value.startswith(p.strip().lower()) for p in expected.split(",")]
        out = parts[0]
        for p in parts[1:]:
            out = out | p
        return out
    if rule == "regex":
        return value.rlike(expected)
    if rule == "lt":
        # A value that is no number breaks the rule.
        return F.coalesce(value.try_cast("double") < F.lit(float(expected)), F.lit(False))
    raise ValueError(f"unknown policy rule {rule!r}")


def audit_config(configs: DataFrame, policy: Sequence[tuple[str, str, str, str]] = DEFAULT_CONFIG_POLICY) -> DataFrame:
    """Each policy against each host running the policy's component.

    A host runs a component when it has any setting for it. ``missing`` when no
    row carries the key with a value, ``violation`` when any value breaks the
    rule (repeated keys all count), else ``ok``. Keys and values are trimmed and
    compared without case; ``values`` lists the distinct trimmed values.
    """
    policy = [(c, k.strip().lower(), r, e) for c, k, r, e in policy]
    rows = configs.select(
        "host",
        "component",
        F.lower(F.trim("key")).alias("nkey"),
        F.trim("value").alias("tvalue"),
    )
    # Tag each row with the policy it is checked against; the policy list is
    # tiny and fixed, so it is compiled into CASE expressions (no join).
    policy_id = F.lit(None).cast("int")
    passes = F.lit(None).cast("boolean")
    for i, (comp, key, rule, expected) in reversed(list(enumerate(policy))):
        hit = (F.col("component") == comp) & (F.col("nkey") == key)
        policy_id = F.when(hit, F.lit(i)).otherwise(policy_id)
        passes = F.when(hit, _policy_passes(rule, expected, F.col("tvalue"))).otherwise(passes)
    tagged = rows.select("host", "component", policy_id.alias("pid"), "tvalue", passes.alias("passes"))
    per_host = tagged.groupBy("host", "component").agg(
        *[
            F.array_sort(F.collect_set(F.when(F.col("pid") == i, F.col("tvalue")))).alias(f"v{i}")
            for i in range(len(policy))
        ],
        *[
            F.max(F.when((F.col("pid") == i) & F.col("tvalue").isNotNull() & ~F.col("passes"), 1)).alias(f"x{i}")
            for i in range(len(policy))
        ],
    )
    # One output row per (host running the component, policy of that component).
    entries = F.array(
        *[
            F.when(
                F.col("component") == comp,
                F.struct(
                    F.lit(key).alias("key"),
                    F.col(f"v{i}").alias("values"),
                    F.col(f"x{i}").isNotNull().alias("broken"),
                ),
            )
            for i, (comp, key, _, _) in enumerate(policy)
        ]
    )
    exploded = per_host.select("host", "component", F.explode(entries).alias("p")).where(F.col("p").isNotNull())
    status = (
        F.when(F.size("p.values") == 0, "missing").when(F.col("p.broken"), "violation").otherwise("ok")
    )
    return exploded.select(
        "host", "component", F.col("p.key").alias("key"), status.alias("status"), F.col("p.values").alias("values")
    )


# --------------------------------------------------------------------------- keytabs


def audit_keytab_modes(keytab_entries: DataFrame, mode: str = "400") -> DataFrame:
    """Keytab files whose permission is not exactly ``mode`` (octal).

    One to four octal digits of the same value pass (``400``, ``0400``);
    anything else, symbolic forms included, is ``bad_mode``.
    """
    files = keytab_entries.groupBy("host", "path").agg(F.max("mode").alias("mode"))
    trimmed = F.trim("mode")
    wanted = int(mode, 8)
    status = (
        F.when(F.col("mode").isNull(), "unknown")
        .when(trimmed.rlike("^[0-7]{1,4}$") & (F.conv(trimmed, 8, 10).cast("int") == wanted), "ok")
        .otherwise("bad_mode")
    )
    return files.select("host", "path", "mode", status.alias("status"))


def kdc_current_kvno(principal_keys: DataFrame, as_of=None, kdc: str = PRIMARY_KDC) -> DataFrame:
    """(principal, kdc_kvno) of one KDC: its latest record at ``as_of`` (ties: highest kvno)."""
    records = principal_keys.where(F.col("kdc") == kdc)
    if as_of is not None:
        records = records.where(F.col("changed_at") <= ts_lit(as_of))
    return _latest_kvno(records, ["principal"]).withColumnRenamed("kvno", "kdc_kvno")


def audit_kvno(keytab_entries: DataFrame, principal_keys: DataFrame, as_of, kdc: str = PRIMARY_KDC) -> DataFrame:
    """Keytab key versions against the primary KDC's current version at ``as_of``.

    Per (host, path, principal): ``not_in_kdc`` without a KDC record, ``ok`` if
    any listed kvno is current, else ``stale`` or ``ahead`` by the highest listed
    kvno. Keytabs hold several KVNOs side by side, so entries are grouped first.
    """
    entries = keytab_entries.select("host", "path", "principal", "kvno").distinct()
    current = kdc_current_kvno(principal_keys, as_of, kdc)
    joined = entries.join(current, "principal", "left")
    grouped = joined.groupBy("host", "path", "principal").agg(
        F.max("kvno").alias("keytab_kvno"),
        F.max("kdc_kvno").alias("kdc_kvno"),
        F.max((F.col("kvno") == F.col("kdc_kvno")).cast("int")).alias("has_current"),
    )
    status = (
        F.when(F.col("kdc_kvno").isNull(), "not_in_kdc")
        .when(F.col("has_current") == 1, "ok")
        .when(F.col("keytab_kvno") < F.col("kdc_kvno"), "stale")
        .otherwise("ahead")
    )
    return grouped.select(
        "host",
        "path",
        "principal",
        F.col("keytab_kvno").cast("int").alias("keytab_kvno"),
        F.col("kdc_kvno").cast("int").alias("kdc_kvno"),
        status.alias("status"),
    )


def keytabs_after_failover(keytab_entries: DataFrame, principal_keys: DataFrame, as_of, replicas: Sequence[str]) -> DataFrame:
    """Keytab principals that work today, with the ``status`` each would have if a replica took over from the primary KDC.

    ``replicas`` is the list of replica KDC names (see :func:`kdc_names`).
    """
    today = audit_kvno(keytab_entries, principal_keys, as_of).where("status = 'ok'").select("host", "path", "principal")
    working = keytab_entries.join(today, ["host", "path", "principal"], "left_semi")
    then = [audit_kvno(working, principal_keys, as_of, r).select(F.lit(r).alias("replica"), "host", "path", "principal", "status") for r in replicas]
    return reduce(DataFrame.unionByName, then, today.where("false").select(F.lit("").alias("replica"), "*", F.lit("").alias("status")))


ENCTYPE_FAMILIES = [("des3-", "3DES", 2), ("des-", "DES", 1), ("arcfour-", "RC4", 3), ("rc4-", "RC4", 3), ("aes", "AES", 4)]


def audit_enctypes(keytab_entries: DataFrame) -> DataFrame:
    """Per (host, principal): keys of weak families only, or a mix of weak and AES.

    Families rank DES < 3DES < RC4 < AES by the lower-case enctype prefix; an
    unrecognised enctype makes the row ``unknown``.
    """
    et = F.lower("enctype")
    rank = F.lit(None).cast("int")
    for prefix, _, r in reversed(ENCTYPE_FAMILIES):
        rank = F.when(et.startswith(prefix), F.lit(r)).otherwise(rank)
    family = {r: name for _, name, r in ENCTYPE_FAMILIES}
    agg = keytab_entries.select("host", "principal", rank.alias("rank")).groupBy("host", "principal").agg(
        F.min("rank").alias("lo"),
        F.max("rank").alias("hi"),
        F.max(F.col("rank").isNull().cast("int")).alias("unrecognised"),
    )

    def fam(c: Column) -> Column:
        out = F.lit(None).cast("string")
        for r, name in family.items():
            out = F.when(c == r, F.lit(name)).otherwise(out)
        return out

    status = (
        F.when(F.col("unrecognised") == 1, "unknown")
        .when(F.coalesce(F.col("hi"), F.lit(0)) < 4, "weak_only")
        .when(F.col("lo") < 4, "mixed")
        .otherwise("ok")
    )
    return agg.select(
        "host", "principal", fam(F.col("lo")).alias("weakest"), fam(F.col("hi")).alias("strongest"), status.alias("status")
    )


def parse_principals(keytab_entries: DataFrame, hosts: DataFrame) -> DataFrame:
    """Split ``primary[/instance]@REALM`` after expanding a ``_HOST`` instance.

    ``_HOST`` becomes the host's FQDN, lower-cased without a trailing dot; a host
    missing from the inventory leaves the name invalid.
    """
    pattern = r"^([^/@]+)(/([^/@]+))?@([^/@]+)$"
    names = keytab_entries.select("host", "principal").distinct()
    fqdns = hosts.select("host", norm_name(F.col("fqdn")).alias("host_fqdn"))
    joined = names.join(fqdns, "host", "left")
    well_formed = F.col("principal").rlike(pattern)
    instance_raw = F.when(F.regexp_extract("principal", pattern, 2) != "", F.regexp_extract("principal", pattern, 3))
    expanded = well_formed & F.coalesce(instance_raw == "_HOST", F.lit(False))
    instance = F.when(expanded, F.col("host_fqdn")).otherwise(instance_raw)
    valid = well_formed & ~(expanded & F.col("host_fqdn").isNull())
    return joined.select(
        "host",
        "principal",
        F.when(valid, F.regexp_extract("principal", pattern, 1)).alias("primary"),
        F.when(valid, instance).alias("instance"),
        F.when(valid, F.regexp_extract("principal", pattern, 4)).alias("realm"),
        expanded.alias("expanded"),
        valid.alias("valid"),
    )


#: Service principal each host role needs in its keytabs.
ROLE_SERVICES = {
    "dn": "dn",
    "nm": "nm",
    "hs2": "hive",
    "hms": "hive",
    "kyuubi": "kyuubi",
    "zk": "zookeeper",
    "rm": "rm",
    "nn": "nn",
    "gw": "spark",
    "kdc": "kadmin",
}


def required_principal(role: Column, fqdn: Column, cluster: Column, realm_suffix: str = ".EXAMPLE.NET") -> Column:
    """``service/fqdn@REALM`` a host of ``role`` needs; NULL for roles without a service."""
    service = F.lit(None).cast("string")
    for r, s in ROLE_SERVICES.items():
        service = F.when(role == r, F.lit(s)).otherwise(service)
    return F.concat(service, F.lit("/"), norm_name(fqdn), F.lit("@"), F.upper(cluster), F.lit(realm_suffix))


def missing_principals(hosts: DataFrame, keytab_entries: DataFrame, realm_suffix: str = ".EXAMPLE.NET") -> DataFrame:
    """Hosts whose keytabs lack the service principal their role requires."""
    need = hosts.select(
        "host",
        required_principal(F.col("role"), F.col("fqdn"), F.col("cluster"), realm_suffix).alias("principal"),
    ).where(F.col("principal").isNotNull())
    held = keytab_entries.select("host", "principal").distinct()
    return need.join(held, ["host", "principal"], "left_anti").withColumn("status", F.lit("missing"))


def keytab_principal_sprawl(keytab_entries: DataFrame) -> DataFrame:
    """Principals whose keys sit in keytabs on two or more hosts."""
    files = keytab_entries.select("principal", "host", "path").distinct()
    return (
        files.groupBy("principal")
        .agg(
            F.count_distinct("host").alias("hosts"),
            F.array_sort(F.collect_set("host")).alias("host_list"),
            F.count("*").alias("paths"),
        )
        .where(F.col("hosts") >= 2)
    )


# --------------------------------------------------------------------------- KDC


def old_key_uses(principal_keys: DataFrame, events: DataFrame, kdc: str = PRIMARY_KDC) -> tuple[DataFrame, DataFrame]:
    """(key changes with validity ranges, events that used an older KVNO while a change was current)."""
    from clusterlens.operators.logs import distinct_events

    changes = principal_keys.where(F.col("kdc") == kdc).select("principal", "kvno", "changed_at").distinct()
    by_kvno = Window.partitionBy("principal").orderBy("kvno")
    changes = changes.withColumn("valid_to", F.lead("changed_at").over(by_kvno)).where(F.col("kvno") >= 2)
    ev = (
        distinct_events(events, ["principal", "kvno", "ts", "host", "level"],
                        where=F.col("principal").isNotNull() & F.col("kvno").isNotNull())
        .select(
            "principal",
            F.col("kvno").alias("used_kvno"),
            "ts",
            "host",
            F.coalesce(F.upper(F.trim("level")).isin("ERROR", "FATAL"), F.lit(False)).alias("is_error"),
        )
    )
    found = as_of(ev, current_changes(changes), ["principal"], "current")
    hits = found.select("*", F.explode("current").alias("change")).select(*ev.columns, "change.*")
    return changes, hits.where(F.col("used_kvno") < F.col("kvno"))


def current_changes(changes: DataFrame) -> DataFrame:
    """For each instant at which a principal's keys change, the changes that are ``current`` from then on.

    ``changes`` are valid from ``changed_at`` up to ``valid_to``. It is one change
    as a rule, more or none where a higher key version was recorded earlier.
    """
    instants = changes.select("principal", F.explode(F.array("changed_at", "valid_to")).alias("ts")).where("ts is not null").distinct()
    change = F.when((F.col("changed_at") <= F.col("ts")) & (F.col("valid_to").isNull() | (F.col("ts") < F.col("valid_to"))), F.struct("kvno", "changed_at"))
    return instants.join(changes, "principal").groupBy("principal", "ts").agg(F.collect_list(change).alias("current"))


def key_rotation_impact(principal_keys: DataFrame, events: DataFrame, kdc: str = PRIMARY_KDC) -> DataFrame:
    """Per key change on the primary KDC, events that still used an older KVNO.

    A change is current from its own instant up to the next higher-kvno change
    of the principal. Each event looks up what was current at its time, so a
    busy principal's events aren't paired with its changes.
    """
    changes, hits = old_key_uses(principal_keys, events, kdc)
    counts = hits.groupBy("principal", "kvno", "changed_at").agg(
        F.count("*").alias("old_key_events"),
        F.count_if("is_error").alias("error_events"),
        F.count_distinct("host").alias("hosts"),
    )
    return changes.join(counts, ["principal", "kvno", "changed_at"], "left").select(
        "principal",
        "kvno",
        "changed_at",
        F.coalesce("old_key_events", F.lit(0)).cast("bigint").alias("old_key_events"),
        F.coalesce("error_events", F.lit(0)).cast("bigint").alias("error_events"),
        F.coalesce("hosts", F.lit(0)).cast("bigint").alias("hosts"),
    )


def rotation_stragglers(principal_keys: DataFrame, events: DataFrame, kdc: str = PRIMARY_KDC) -> DataFrame:
    """Per key change and host, how long the host kept using an older KVNO.

    One row per (principal, kvno, host) with old-key events while that change
    was current: the count, errors among them, the last such use and how many
    seconds after the change it came. Hosts at the top are the ones still
    holding a stale keytab or cached ticket.
    """
    _, hits = old_key_uses(principal_keys, events, kdc)
    return hits.groupBy("principal", "kvno", "changed_at", "host").agg(
        F.count("*").alias("old_key_events"),
        F.count_if("is_error").alias("error_events"),
        F.max("ts").alias("last_old_use"),
    ).withColumn("lag_s", seconds_between(F.col("changed_at"), F.col("last_old_use")))


def kdc_replica_drift(principal_keys: DataFrame, replicas: Sequence[str], primary: str = PRIMARY_KDC) -> DataFrame:
    """Per replica KDC, principals ``missing``, ``extra`` or at a different current KVNO.

    ``replicas`` is the list of replica KDC names (see :func:`kdc_names`).
    """
    current = _latest_kvno(principal_keys.select("kdc", "principal", "kvno", "changed_at"), ["kdc", "principal"])
    prim = current.where(F.col("kdc") == primary).select("principal", F.col("kvno").alias("primary_kvno"))
    repl = current.where(F.col("kdc").isin(*replicas)).select(
        F.col("kdc").alias("replica"), "principal", F.col("kvno").alias("replica_kvno")
    )
    if not replicas:
        return repl.select("replica", "principal", F.lit("missing").alias("status"), F.lit(None).cast("int").alias("primary_kvno"), "replica_kvno").limit(0)
    prim_per_replica = prim.withColumn("replica", F.explode(F.array(*[F.lit(r) for r in replicas])))
    both = prim_per_replica.join(repl, ["replica", "principal"], "full_outer")
    status = (
        F.when(F.col("replica_kvno").isNull(), "missing")
        .when(F.col("primary_kvno").isNull(), "extra")
        .when(F.col("primary_kvno") != F.col("replica_kvno"), "kvno_differs")
    )
    return both.select(
        "replica", "principal", status.alias("status"), F.col("primary_kvno").cast("int"), F.col("replica_kvno").cast("int")
    ).where(F.col("status").isNotNull())


def kdc_names(principal_keys: DataFrame, primary: str = PRIMARY_KDC) -> list[str]:
    """Distinct replica KDC names, one for each server."""
    names = [r[0] for r in principal_keys.select("kdc").distinct().collect()]
    return sorted(n for n in names if n != primary and n is not None)


def kdc_propagation_lag(principal_keys: DataFrame, replicas: Sequence[str], primary: str = PRIMARY_KDC) -> DataFrame:
    """How long key changes take to reach each replica, and how many never arrived.

    Percentiles use Spark's exact ``percentile`` aggregate, whose buffer is a
    value-to-count map merged map-side, so a replica's group never ships raw rows.
    """
    keys = principal_keys.select("kdc", "principal", "kvno", "changed_at").distinct()
    prim = keys.where(F.col("kdc") == primary).groupBy("principal", "kvno").agg(F.min("changed_at").alias("p_at"))
    repl = (
        keys.where(F.col("kdc").isin(*replicas))
        .groupBy("kdc", "principal", "kvno")
        .agg(F.min("changed_at").alias("r_at"))
        .withColumnRenamed("kdc", "replica")
    )
    per = prim.withColumn("replica", F.explode(F.array(*[F.lit(r) for r in replicas]))).join(
        repl, ["replica", "principal", "kvno"], "left"
    )
    lag = seconds_between(F.col("p_at"), F.col("r_at"))
    return (
        per.select("replica", lag.alias("lag_s"))
        .groupBy("replica")
        .agg(
            F.count("*").alias("changes"),
            F.count("lag_s").alias("arrived"),
            F.count_if(F.col("lag_s").isNull()).alias("missing"),
            F.percentile("lag_s", 0.5).alias("median_s"),
            F.percentile("lag_s", 0.95).alias("p95_s"),
            F.max("lag_s").alias("max_s"),
        )
    )


def dormant_principals(principal_keys: DataFrame, events: DataFrame, as_of, days: int = 14, kdc: str = PRIMARY_KDC) -> DataFrame:
    """Principals on the primary KDC with no log event in ``[as_of - days, as_of)``."""
    from clusterlens.operators.logs import distinct_events

    asof = ts_lit(as_of)
    start = asof - F.expr(f"INTERVAL {int(days)} DAYS")
    registered = _latest_kvno(
        principal_keys.where((F.col("kdc") == kdc) & ~F.col("principal").startswith("krbtgt/")), ["principal"]
    ).withColumnRenamed("kvno", "current_kvno")
    seen = (
        distinct_events(events, ["principal", "ts"], where=F.col("principal").isNotNull())
        .groupBy("principal")
        .agg(
            F.max("ts").alias("last_seen"),
            F.max(((F.col("ts") >= start) & (F.col("ts") < asof)).cast("int")).alias("recent"),
        )
    )
    return (
        registered.join(seen, "principal", "left")
        .where(F.coalesce(F.col("recent"), F.lit(0)) == 0)
        .select("principal", "last_seen", F.col("current_kvno").cast("int"))
    )


# --------------------------------------------------------------------------- jobs and tickets


def audit_long_jobs(query_runs: DataFrame, as_of, max_days: float = 7) -> DataFrame:
    """Jobs without a keytab that ran longer than ``max_days`` (running jobs to ``as_of``)."""
    runtime = seconds_between(F.col("started_at"), F.coalesce(F.col("ended_at"), ts_lit(as_of)))
    status = F.when((F.col("has_keytab") == F.lit(False)) & (runtime > F.lit(max_days * 86400.0)), "needs_keytab").otherwise("ok")
    return query_runs.select("run_id", "host", "run_as", runtime.alias("runtime_s"), status.alias("status"))


#: Default impersonation grants: (proxy_user, run_as, host); ``*`` matches anything.
DEFAULT_PROXY_GRANTS = [("hive", "*", "*"), ("kyuubi", "*", "*")]


def audit_proxy_users(query_runs: DataFrame, grants: Sequence[tuple[str, str, str]] = DEFAULT_PROXY_GRANTS) -> DataFrame:
    """Impersonated jobs whose proxy account has no grant for that user and host.

    The grant list is compiled into one boolean expression, so there is no join.
    """
    granted = F.lit(False)
    for proxy, run_as, host in grants:
        cond = F.col("proxy_user") == proxy
        if run_as != "*":
            cond = cond & (F.col("run_as") == run_as)
        if host != "*":
            cond = cond & (F.col("host") == host)
        granted = granted | F.coalesce(cond, F.lit(False))
    return query_runs.where(F.col("proxy_user").isNotNull()).select(
        "run_id", "host", "proxy_user", "run_as", F.when(granted, "ok").otherwise("ungranted").alias("status")
    )


def _ticket_columns(as_of, warn_s: float) -> dict[str, Column]:
    asof = ts_lit(as_of)
    left = seconds_between(asof, F.col("ends_at"))
    status = (
        F.when(asof < F.col("starts_at"), "not_yet_valid")
        .when(asof >= F.col("ends_at"), "expired")
        .when(left <= F.lit(float(warn_s)), "expiring")
        .otherwise("valid")
    )
    flags = F.upper(F.regexp_replace("flags", r"\s", ""))
    renewable = flags.contains("R")
    can_renew = F.coalesce(
        renewable & status.isin("valid", "expiring") & (F.col("renew_until") > F.col("ends_at")), F.lit(False)
    )
    return {
        "status": status,
        "forwardable": flags.contains("F"),
        "renewable": renewable,
        "initial": flags.contains("I"),
        "preauth": flags.contains("A"),
        "can_renew": can_renew,
        "seconds_left": left,
    }


def ticket_status(tickets: DataFrame, as_of, warn_s: float = 3600) -> DataFrame:
    """Ticket and token validity on ``[starts_at, ends_at)`` at ``as_of``, decoded flags, renewability."""
    cols = _ticket_columns(as_of, warn_s)
    return tickets.select("ticket_id", *[c.alias(n) for n, c in cols.items()])


def ticket_expiry_forecast(tickets: DataFrame, as_of, hours: int = 24, warn_s: float = 3600) -> DataFrame:
    """Per kind and hour of the next ``hours`` hours, live tickets expiring and how many could renew.

    The (kind, hour) grid comes from the distinct kinds exploded over the hour
    offsets, so empty hours get zeros without a cross join.
    """
    asof = ts_lit(as_of)
    cols = _ticket_columns(as_of, warn_s)
    live = tickets.where((F.col("starts_at") <= asof) & (asof < F.col("ends_at")))
    n = F.floor(seconds_between(asof, F.col("ends_at")) / 3600.0).cast("int")
    counts = (
        live.select("kind", n.alias("n"), cols["can_renew"].alias("can_renew"))
        .where(F.col("n") < hours)
        .groupBy("kind", "n")
        .agg(F.count("*").alias("expiring"), F.count_if("can_renew").alias("renewable"))
    )
    grid = tickets.select("kind").distinct().withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))))
    return grid.join(counts, ["kind", "n"], "left").select(
        "kind",
        (asof + F.make_dt_interval(hours=F.col("n"))).alias("hour"),
        F.coalesce("expiring", F.lit(0)).cast("bigint").alias("expiring"),
        F.coalesce("renewable", F.lit(0)).cast("bigint").alias("renewable"),
    )


# --------------------------------------------------------------------------- host software


def parse_java_version(version: Column) -> tuple[Column, Column]:
    """(major, update) of a Java version string; both NULL when unrecognised.

    ``1.8.0_N[-text]`` and ``8uN`` are Java 8 update N; ``M.x.y`` with M >= 9 is
    major M without an update number.
    """
    old = r"^1\.8\.0_(\d+)(-.*)?$"
    short = r"^8u(\d+)$"
    modern = r"^(\d+)\.(\d+)\.(\d+)$"
    modern_major = F.regexp_extract(version, modern, 1).try_cast("int")
    major = (
        F.when(version.rlike(old) | version.rlike(short), F.lit(8))
        .when(version.rlike(modern) & (modern_major >= 9), modern_major)
    )
    update = (
        F.when(version.rlike(old), F.regexp_extract(version, old, 1).try_cast("int"))
        .when(version.rlike(short), F.regexp_extract(version, short, 1).try_cast("int"))
    )
    return major.cast("int"), update.cast("int")


def audit_jce(hosts: DataFrame, min_update: int = 152) -> DataFrame:
    """Java 8 hosts below ``min_update`` without the unlimited-strength policy files."""
    major, update = parse_java_version(F.col("java_version"))
    staged = hosts.select("host", "jce_policy", major.alias("java_major"), update.alias("java_update"))
    status = (
        F.when(F.col("java_major").isNull(), "unknown")
        .when((F.col("java_major") != 8) | (F.col("java_update") >= min_update), "ok")
        .when(F.col("jce_policy") == F.lit(False), "needs_policy")
        .when(F.col("jce_policy") == F.lit(True), "ok")
        .otherwise("unknown")
    )
    return staged.select("host", "java_major", "java_update", status.alias("status"))


#: Known result and hang bugs: (bug_id, first affected version, first fixed version or None).
DEFAULT_BUG_INDEX = [("DEMO-1", "2.3.0", "2.3.10"), ("DEMO-2", "3.0.0", None), ("DEMO-3", "3.1.2", "3.1.3")]


def version_array(version: Column) -> Column:
    """Dot-separated non-negative integers as ``array<bigint>``; NULL for anything else.

    Arrays compare part by part and a missing trailing part ranks lowest.
    """
    parts = F.transform(F.split(version, r"\."), lambda p: p.try_cast("decimal(38,0)"))
    return F.when(version.rlike(r"^\d+(\.\d+)*$"), parts)


def match_known_bugs(hosts: DataFrame, bug_index: Sequence[tuple[str, str, str | None]] = DEFAULT_BUG_INDEX, version_col: str = "hive_version") -> DataFrame:
    """Hosts whose version lies in ``[introduced, fixed)`` of a known bug.

    The index is a short list, so each host row is expanded against it in place
    instead of a range join.
    """
    bugs = F.array(
        *[
            F.struct(
                F.lit(b).alias("bug_id"),
                version_array(F.lit(lo)).alias("lo"),
                version_array(F.lit(hi).cast("string")).alias("hi"),
            )
            for b, lo, hi in bug_index
        ]
    )
    v = version_array(F.col(version_col))
    staged = hosts.select("host", F.col(version_col).alias("hive_version"), v.alias("v"), F.explode(bugs).alias("b"))
    hit = (F.col("v") >= F.col("b.lo")) & (F.col("b.hi").isNull() | (F.col("v") < F.col("b.hi")))
    return staged.where(F.col("v").isNotNull() & hit).select("host", "hive_version", F.col("b.bug_id").alias("bug_id"))


# --------------------------------------------------------------------------- configuration


def config_drift(config_entries: DataFrame, hosts: DataFrame) -> DataFrame:
    """Hosts whose setting differs from the value most peers of the same cluster and role hold."""
    values = (
        config_entries.where(F.col("value").isNotNull())
        .select("host", "component", F.trim("key").alias("key"), F.lower(F.trim("value")).alias("value"))
        .distinct()
        .join(hosts.select("host", "cluster", "role"), "host")
    )
    group = ["cluster", "role", "component", "key"]
    per_value = values.groupBy(*group, "value").agg(F.count("*").alias("n"))
    majority = per_value.groupBy(*group).agg(
        F.min_by("value", F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("majority_value"),
        F.max("n").alias("hosts_with_majority"),
    )
    per_host = values.groupBy("host", *group).agg(F.array_sort(F.collect_set("value")).alias("host_values"))
    in_group = per_host.groupBy(*group).agg(F.count("*").alias("hosts_in_group"))
    out = per_host.join(majority, group).join(in_group, group)
    return out.where(F.col("host_values") != F.array(F.col("majority_value"))).select(
        "host", "cluster", "role", "component", "key", "majority_value", "host_values", "hosts_in_group", "hosts_with_majority"
    )


# --------------------------------------------------------------------------- credentials about to fail


def jobs_losing_credentials(query_runs: DataFrame, tickets: DataFrame, as_of) -> DataFrame:
    """For each running job without a keytab, when the last ticket or token of its user runs out.

    A renewable credential lasts until its renewal limit. Credentials are
    reduced to one row per user before they meet the jobs.
    """
    asof = ts_lit(as_of)
    usable = F.col("kind").isin("TGT", "TOKEN") & (F.col("starts_at") <= asof) & (asof < F.col("ends_at"))
    lasts = F.when(_ticket_columns(as_of, 3600)["can_renew"], F.col("renew_until")).otherwise(F.col("ends_at"))
    realm = r"@[^@]+\z"
    per_user = (
        tickets.where(usable & F.col("principal").rlike(realm))
        .groupBy(F.regexp_replace("principal", realm, "").alias("run_as"))
        .agg(F.count("*").alias("n"), F.max(lasts).alias("valid_until"))
    )
    jobs = query_runs.where(F.col("ended_at").isNull() & ~F.col("has_keytab")).select("run_id", "host", "run_as")
    return jobs.join(per_user, "run_as", "left").select(
        "run_id", "host", "run_as", F.coalesce("n", F.lit(0)).alias("credentials"), "valid_until",
        seconds_between(asof, F.col("valid_until")).alias("seconds_left"),
    )


def key_change_plan(keytab_entries: DataFrame, tickets: DataFrame, events: DataFrame, as_of, days: int = 30) -> DataFrame:
    """What changing the key of each keytab principal would break, and the hour of day in which it is used least.

    Use is counted over the ``days`` before ``as_of``; of equally quiet UTC hours the earliest is given.
    """
    from clusterlens.operators.logs import distinct_events

    asof = ts_lit(as_of)
    recent = (F.col("ts") >= asof - F.expr(f"INTERVAL {int(days)} DAYS")) & (F.col("ts") < asof)
    used = distinct_events(events, ["principal", "ts", "host"], where=F.col("principal").isNotNull() & recent)
    hour = F.pmod(F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)), F.lit(24))
    use = used.groupBy("principal").agg(
        F.count_distinct("host").alias("active_hosts"),
        F.max("ts").alias("last_used"),
        F.array(*[F.count_if(hour == h) for h in range(24)]).alias("by_hour"),
    )
    exports = keytab_entries.groupBy("principal").agg(F.count_distinct("host", "path").alias("keytabs"))
    live = tickets.where((F.col("starts_at") <= asof) & (asof < F.col("ends_at")))
    live = live.groupBy(F.col("service").alias("principal")).agg(F.count("*").alias("live_tickets"))
    quiet = F.array_position("by_hour", F.array_min("by_hour")) - 1
    return exports.join(live, "principal", "left").join(use, "principal", "left").select(
        "principal", "keytabs", F.coalesce("live_tickets", F.lit(0)).alias("live_tickets"),
        F.coalesce("active_hosts", F.lit(0)).alias("active_hosts"), "last_used",
        F.coalesce(quiet, F.lit(0)).cast("int").alias("quiet_hour"),
    )
