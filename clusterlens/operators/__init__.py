"""DataFrame-in, DataFrame-out operators.

- ``audits``      one status row per inventory item (clock, DNS, keytabs, KDCs, jobs, tickets)
- ``logs``        event de-duplication, parsing, error classification and error reports
- ``monitoring``  failure rates, alerts, incidents, probes, troubleshooting stages
- ``diagnostics`` memory leaks, query concurrency, locks, result diffs, correlated failures
- ``graph``       bounded shortest paths, reachability, connected components
- ``fleet``       findings across all audits and host health scores
- ``sketches``    distinct-count and heavy-hitter estimates
- ``models``      error-code classifier, host behaviour baseline, forecasts, template families
- ``sequences``   helpers for ordered per-key work in time chunks
"""
