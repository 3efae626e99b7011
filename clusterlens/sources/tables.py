"""The fleet tables as collectors deliver them: one Parquet dataset per table.

Readers return plain ``spark.read.parquet`` DataFrames, so Catalyst prunes
columns and pushes filters into the scan of whatever an operator uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tables of the fleet data model and what one row of each stands for.
FLEET_TABLES = {
    "hosts": "inventory snapshot, one row per host",
    "keytab_entries": "exported keytab listing, one row per (host, file, principal, kvno, enctype)",
    "principal_keys": "key change records held by each KDC",
    "service_logs": "structured log events shipped by agents",
    "log_lines": "raw lines of service log files",
    "probe_results": "diagnostic probe runs",
    "process_metrics": "process memory samples",
    "config_entries": "settings in long form",
    "query_runs": "queries and jobs",
    "lock_snapshots": "lock tables captured from query servers",
    "tickets": "credential caches and delegation tokens",
    "incident_events": "troubleshooting timeline",
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
