"""Ready-made reports over a folder of fleet tables.

Each function takes a session and the folder holding the tables
(``{base}/{table}.parquet``) and returns the report as a DataFrame; nothing is
collected. Audits are evaluated at :data:`AUDIT_AS_OF`, the instant the
inventory snapshot was taken; memory trends are measured from
:data:`TREND_ORIGIN`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.operators import audits, cases, fleet, graph, logs, monitoring, patterns
from clusterlens.sources.tables import read_table

AUDIT_AS_OF = "2026-03-31 00:00:00"
TREND_ORIGIN = "2026-03-01 00:00:00"


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _classified(spark, base, keep_message=False):
    return logs.classify_errors(_t(spark, base, "service_logs"), keep_message=keep_message)


# --------------------------------------------------------------------------- audits


def audit_clock_skew(spark, base):
    """Hosts whose clock is more than five minutes from the KDC; Kerberos rejects their tickets."""
    return audits.audit_clock_skew(_t(spark, base, "hosts"))


def audit_dns(spark, base):
    """Hosts without a fully qualified name or with forward/reverse DNS answers that disagree with the inventory."""
    return audits.audit_dns(_t(spark, base, "hosts"))


def audit_config(spark, base):
    """Kerberos-related settings of each host against the default policy list: missing keys and violating values."""
    return audits.audit_config(_t(spark, base, "config_entries"))


def audit_keytab_modes(spark, base):
    """Keytab files whose permission is not owner-read-only (400)."""
    return audits.audit_keytab_modes(_t(spark, base, "keytab_entries"))


def audit_kvno(spark, base):
    """Each keytab's key versions against the primary KDC's current version: ok, stale, ahead or unknown to the KDC."""
    return audits.audit_kvno(_t(spark, base, "keytab_entries"), _t(spark, base, "principal_keys"), AUDIT_AS_OF)


def key_rotation_impact(spark, base):
    """Per key change on the primary KDC, the events that still used an older key version afterwards."""
    return audits.key_rotation_impact(_t(spark, base, "principal_keys"), _t(spark, base, "service_logs"))


def audit_long_jobs(spark, base):
    """Jobs without a keytab that ran longer than seven days, beyond what renewable tickets allow."""
    return audits.audit_long_jobs(_t(spark, base, "query_runs"), AUDIT_AS_OF)


def audit_jce(spark, base):
    """Java 8 hosts below update 152 without the unlimited-strength crypto policy files."""
    return audits.audit_jce(_t(spark, base, "hosts"))


def audit_enctypes(spark, base):
    """Keytab principals holding only weak encryption types, or weak keys next to AES ones."""
    return audits.audit_enctypes(_t(spark, base, "keytab_entries"))


def ticket_status(spark, base):
    """Validity of each ticket and delegation token at the audit instant, its flags and whether it can be renewed."""
    return audits.ticket_status(_t(spark, base, "tickets"), AUDIT_AS_OF)


def ticket_expiry_forecast(spark, base):
    """Live tickets and tokens expiring in each hour of the next day, and how many of them could be renewed."""
    return audits.ticket_expiry_forecast(_t(spark, base, "tickets"), AUDIT_AS_OF)


def parse_principals(spark, base):
    """Keytab principal names split into primary, instance and realm after expanding _HOST."""
    return audits.parse_principals(_t(spark, base, "keytab_entries"), _t(spark, base, "hosts"))


def missing_principals(spark, base):
    """Service principals a host's role requires that none of its keytabs holds."""
    return audits.missing_principals(_t(spark, base, "hosts"), _t(spark, base, "keytab_entries"))


def audit_proxy_users(spark, base):
    """Impersonated jobs whose proxy account has no grant for that user and host."""
    return audits.audit_proxy_users(_t(spark, base, "query_runs"))


def keytab_principal_sprawl(spark, base):
    """Service principals whose keys sit in keytabs on more than one host."""
    return audits.keytab_principal_sprawl(_t(spark, base, "keytab_entries"))


def config_drift(spark, base):
    """Hosts whose setting differs from the value most hosts of the same cluster and role hold."""
    return audits.config_drift(_t(spark, base, "config_entries"), _t(spark, base, "hosts"))


def match_known_bugs(spark, base):
    """Hosts whose Hive version lies in the affected range of a known result or hang bug."""
    return audits.match_known_bugs(_t(spark, base, "hosts"))


def kdc_replica_drift(spark, base):
    """Principals each replica KDC is missing, holds extra, or holds at another key version than the primary."""
    keys = _t(spark, base, "principal_keys")
    return audits.kdc_replica_drift(keys, audits.kdc_names(keys))


def kdc_propagation_lag(spark, base):
    """How long key changes take to reach each replica KDC, and how many never arrived."""
    keys = _t(spark, base, "principal_keys")
    return audits.kdc_propagation_lag(keys, audits.kdc_names(keys))


def dormant_principals(spark, base):
    """Principals on the primary KDC that no event used in the last two weeks: clean-up candidates."""
    return audits.dormant_principals(_t(spark, base, "principal_keys"), _t(spark, base, "service_logs"), AUDIT_AS_OF)


def kvno_findings(spark, base):
    """Keytabs whose key version no longer matches the primary KDC."""
    return audit_kvno(spark, base).where(F.col("status") != "ok")


def fleet_doctor(spark, base):
    """Every non-ok row of every fleet audit as one findings list (check, host, subject, status)."""
    return fleet.fleet_doctor(
        _t(spark, base, "hosts"),
        _t(spark, base, "keytab_entries"),
        _t(spark, base, "principal_keys"),
        _t(spark, base, "config_entries"),
        _t(spark, base, "query_runs"),
        AUDIT_AS_OF,
    )


def findings_by_cluster(spark, base):
    """Findings per cluster and check with cluster subtotals and a fleet total."""
    return fleet.findings_by_cluster(fleet_doctor(spark, base), _t(spark, base, "hosts"))


def health_scorecard(spark, base):
    """Per host, the distinct failed checks, a health score and its rank within the cluster."""
    return fleet.health_scorecard(_t(spark, base, "hosts"), fleet_doctor(spark, base))


# --------------------------------------------------------------------------- logs


def classify_errors(spark, base):
    """Every error event with one code from the error dictionary (first matching phrase), else UNKNOWN."""
    return _classified(spark, base)


def explain_errors(spark, base):
    """Classified error events with the root cause and fix of their code."""
    return logs.explain_errors(_classified(spark, base))


def top_problems(spark, base):
    """The 50 most frequent error codes per component with host spread and first and last sighting."""
    return logs.top_problems(_classified(spark, base), "component", 50)


def root_cause_tree(spark, base):
    """Error counts and shares at every node of the category > code > component hierarchy."""
    return logs.root_cause_tree(_classified(spark, base))


def match_symptoms(spark, base):
    """Per host, the diagnosis rules whose symptom codes were all observed, most specific first."""
    return logs.match_symptoms(_classified(spark, base))


def search_logs(spark, base):
    """Fleet-wide grep for out-of-memory errors with two events of context on each side."""
    return logs.search_logs(_t(spark, base, "service_logs"), "outofmemoryerror", 2, 2)


def message_templates(spark, base):
    """Error message templates (numbers masked) with their events, hosts and time range."""
    return logs.message_templates(_t(spark, base, "service_logs"))


def error_examples_sample(spark, base):
    """Up to five random example events per error code for a readable digest."""
    return logs.error_examples_sample(_classified(spark, base, keep_message=True), 5)


def error_cooccurrence(spark, base):
    """Pairs of error codes striking the same host in the same hour, with their lift."""
    return logs.error_cooccurrence(_classified(spark, base))


def late_arrival_profile(spark, base):
    """Delivery delay percentiles per component, to size streaming watermarks."""
    return logs.late_arrival_profile(_t(spark, base, "service_logs"))


def kdc_request_rate(spark, base):
    """Ticket requests, replies and failures per KDC host and minute, to find load peaks."""
    return logs.kdc_request_rate(_t(spark, base, "service_logs"))


def kdc_outages(spark, base):
    """Periods in which requests reached a cluster's KDCs and none of them replied."""
    return logs.kdc_outages(_t(spark, base, "service_logs"), _t(spark, base, "hosts"))


def top_failing_principals(spark, base):
    """The 100 principals behind the most error events, with their spread and most frequent code."""
    return logs.top_failing_principals(_classified(spark, base), 100)


def stack_trace_signatures(spark, base):
    """Error events grouped by the first frame of their stack trace."""
    return logs.stack_trace_signatures(_classified(spark, base, keep_message=True))


def skew_error_correlation(spark, base):
    """Error profiles of hosts with, without and of unknown clock skew."""
    return logs.skew_error_correlation(_classified(spark, base), audits.audit_clock_skew(_t(spark, base, "hosts")))


def kvno_mismatch_errors(spark, base):
    """Keytab KVNO findings with the credential errors their host logged."""
    return logs.kvno_mismatch_errors(kvno_findings(spark, base), _classified(spark, base))


def auth_funnel(spark, base):
    """Authentication exchanges reaching each of the six Kerberos steps, and the drop-off between them."""
    return logs.auth_funnel(_t(spark, base, "service_logs"))


def auth_flow_latency(spark, base):
    """Daily latency of completed authentication exchanges (median, p95, max)."""
    return logs.auth_flow_latency(_t(spark, base, "service_logs"))


def log_volume_daily(spark, base):
    """Events, bytes and errors per host and day with the host's share of the day."""
    return logs.log_volume_daily(_t(spark, base, "service_logs"))


def trust_paths(spark, base):
    """Realm pairs connected by cross-realm trust within four hops, with the fewest hops."""
    return graph.trust_paths(_t(spark, base, "principal_keys"), 4)


def realm_auth_failures(spark, base):
    """Cross-realm referral failures per realm pair, checked against the trust graph."""
    return logs.realm_auth_failures(_classified(spark, base, keep_message=True), trust_paths(spark, base))


# --------------------------------------------------------------------------- monitoring


def failure_rates(spark, base):
    """Events, errors and error ratio per host over one-day windows sliding every six hours."""
    return monitoring.failure_rates(_t(spark, base, "service_logs"), ["host"], "1 day", "6 hours")


def alert_transitions(spark, base):
    """Per host, firing at the third consecutive error event and resolved at the next non-error event."""
    return monitoring.alert_transitions(_t(spark, base, "service_logs"), 3)


def incident_sessions(spark, base):
    """Per host, bursts of error events separated by more than 30 quiet minutes."""
    return monitoring.incident_sessions(_t(spark, base, "service_logs"), 1800)


def error_rate_anomalies(spark, base):
    """Host-hours whose error count jumps far above the host's own trailing 24-hour baseline."""
    return monitoring.error_rate_anomalies(_t(spark, base, "service_logs"))


def stage_durations(spark, base):
    """Time between adjacent troubleshooting stages: count, median and 95th percentile."""
    return monitoring.stage_durations(_t(spark, base, "incident_events"))


def open_incidents(spark, base):
    """Incidents not yet recorded as closed, with age and last stage reached."""
    return monitoring.open_incidents(_t(spark, base, "incident_events"), AUDIT_AS_OF)


def triage_probes(spark, base):
    """Per host, the first level of the kinit > kvno > access > cross-realm probe tree that fails or was not tested."""
    return monitoring.triage_probes(_t(spark, base, "probe_results"), AUDIT_AS_OF)


def probe_availability(spark, base):
    """Daily availability of each diagnostic probe on each host."""
    return monitoring.probe_availability(_t(spark, base, "probe_results"))


def probe_flapping(spark, base):
    """Probes that keep flipping between pass and fail on a host."""
    return monitoring.probe_flapping(_t(spark, base, "probe_results"))


def probe_latency_quantiles(spark, base):
    """Approximate latency percentiles per probe type."""
    return monitoring.probe_latency_quantiles(_t(spark, base, "probe_results"))


# --------------------------------------------------------------------------- diagnostics


def host_alias_groups(spark, base):
    """Inventory rows that are probably one machine, linked by shared addresses or names."""
    return graph.host_alias_groups(_t(spark, base, "hosts"))


# --------------------------------------------------------------------------- written jobs


def _tables(spark, base, names):
    return {n: _t(spark, base, n) for n in names}


def kvno_audit_run(spark, base):
    """Run the KVNO audit job into a fresh work folder and read its findings back."""
    from clusterlens.plans import jobs
    from clusterlens.session import work_path

    out = jobs.run_kvno_audit(
        spark, _t(spark, base, "keytab_entries"), _t(spark, base, "principal_keys"), AUDIT_AS_OF, work_path(spark, "kvno_audit")
    )
    return spark.read.parquet(out)


FLEET_INPUTS = ["hosts", "keytab_entries", "principal_keys", "config_entries", "query_runs"]


def fleet_audit_run(spark, base):
    """Run the nightly fleet audit job and read back the host scorecard."""
    from clusterlens.plans import jobs
    from clusterlens.session import work_path

    paths = jobs.run_fleet_audit(spark, _tables(spark, base, FLEET_INPUTS), AUDIT_AS_OF, work_path(spark, "fleet_audit"))
    return spark.read.parquet(paths["scorecard"])


#: Nightly runs replayed into the findings history: a week before the audit date and the audit date.
HISTORY_RUNS = ["2026-03-24 00:00:00", AUDIT_AS_OF]


def findings_history_merge(spark, base):
    """Merge the fleet findings of successive nightly runs into a history and read it back."""
    from clusterlens.plans import jobs
    from clusterlens.session import work_path

    tables = _tables(spark, base, FLEET_INPUTS)
    root = work_path(spark, "findings_history")
    for as_of in HISTORY_RUNS:
        findings = fleet.fleet_doctor(*[tables[n] for n in FLEET_INPUTS], as_of)
        jobs.write_findings_history(spark, root, findings, as_of)
    return jobs.read_findings_history(spark, root)


def result_regression_run(spark, base):
    """Query results that an engine upgrade changed: write them and a verdict per query, and read them back."""
    from clusterlens.plans import jobs
    from clusterlens.session import work_path

    paths = jobs.run_result_regression(spark, _t(spark, base, "query_results"), work_path(spark, "result_regression"))
    return spark.read.parquet(paths["differences"])


def case_library_run(spark, base):
    """Add every solved incident to the case library with its symptoms, likely cause and fix, and read it back."""
    from clusterlens.plans import jobs
    from clusterlens.session import work_path

    solved = monitoring.solved_incidents(_t(spark, base, "incident_events"), AUDIT_AS_OF)
    found = cases.solved_cases(solved, _classified(spark, base), _t(spark, base, "probe_results"))
    return jobs.add_cases(spark, found, work_path(spark, "case_library"))


def similar_cases(spark, base):
    """For each open incident, the three solved cases with the most similar error codes."""
    opened = cases.with_symptoms(open_incidents(spark, base), _classified(spark, base), _t(spark, base, "probe_results"))
    return cases.similar_cases(opened, case_library_run(spark, base))


# --------------------------------------------------------------------------- estimates and models


def distinct_principals_approx(spark, base):
    """Estimated distinct principals per host and day (HyperLogLog), cheap over the whole fleet's logs."""
    from clusterlens.operators import sketches

    return sketches.distinct_principals_approx(_t(spark, base, "service_logs"))


def heavy_principals_approx(spark, base):
    """Principals behind at least one percent of all events."""
    from clusterlens.operators import sketches

    return sketches.heavy_principals(_t(spark, base, "service_logs"), 0.01)


def error_message_classifier(spark, base):
    """Error-code classifier trained on message text, scored on held-out events (event_id % 5 == 0)."""
    from clusterlens.operators import models

    return models.error_message_classifier(_classified(spark, base, keep_message=True))


def host_anomaly_model(spark, base):
    """Hosts whose last week departs from their own earlier log, probe and memory behaviour."""
    from clusterlens.operators import models

    return models.host_anomaly_model(
        _t(spark, base, "service_logs"), _t(spark, base, "probe_results"), _t(spark, base, "process_metrics"), AUDIT_AS_OF
    )


#: Last full day of the delivered month; the forecast is for the day after.
FORECAST_LAST_DAY = "2026-03-30"


def error_volume_forecast(spark, base):
    """Next-day error count per cluster and error code from the past four weeks."""
    from clusterlens.operators import models

    return models.error_volume_forecast(_classified(spark, base), _t(spark, base, "hosts"), FORECAST_LAST_DAY)


def log_template_clustering(spark, base):
    """Error message templates grouped into families that inherit the family's most common code."""
    from clusterlens.operators import models

    return models.log_template_clustering(_classified(spark, base, keep_message=True))


def rotation_stragglers(spark, base):
    """Per key change and host, old-key events after the change and how long the host kept sending them."""
    return audits.rotation_stragglers(_t(spark, base, "principal_keys"), _t(spark, base, "service_logs"))


def jobs_losing_credentials(spark, base):
    """When the last credential of each running job without a keytab runs out."""
    return audits.jobs_losing_credentials(_t(spark, base, "query_runs"), _t(spark, base, "tickets"), AUDIT_AS_OF)


def key_change_plan(spark, base):
    """What a key change would break for each keytab principal, and its quietest hour."""
    return audits.key_change_plan(
        _t(spark, base, "keytab_entries"), _t(spark, base, "tickets"), _t(spark, base, "service_logs"), AUDIT_AS_OF
    )


def blamed_hosts(spark, base):
    """Hosts that others report as slow or unreachable, next to the errors they logged themselves."""
    return logs.blamed_hosts(_t(spark, base, "service_logs"), _classified(spark, base), _t(spark, base, "hosts"))


def symptom_rule_mining(spark, base):
    """Diagnosis rules learned from history: error codes and failed probes that bring a further one with them."""
    return patterns.symptom_rules(_classified(spark, base), _t(spark, base, "probe_results"))


def hang_precursors(spark, base):
    """Sequences of errors in the six hours before a service hung, next to how often they precede healthy probes."""
    return patterns.hang_precursors(_classified(spark, base), _t(spark, base, "probe_results"))


def memory_leaks_across_restarts(spark, base):
    """Processes whose off-heap memory grows between restarts; a single jump isn't taken for a leak."""
    return patterns.leaks_across_restarts(_t(spark, base, "process_metrics"), TREND_ORIGIN)


def oom_suspect_queries(spark, base):
    """Query shapes that run suspiciously often when their server runs out of memory."""
    return patterns.oom_suspects(_t(spark, base, "query_runs"), _classified(spark, base), AUDIT_AS_OF)


def failover_readiness_run(spark, base):
    """Keytabs that would stop working if a replica KDC took over: write them and a summary, and read the summary back."""
    from clusterlens.plans import jobs
    from clusterlens.session import work_path

    tables = [_t(spark, base, name) for name in ("keytab_entries", "principal_keys", "hosts")]
    return spark.read.parquet(jobs.run_failover_check(spark, *tables, AUDIT_AS_OF, work_path(spark, "failover"))["summary"])
