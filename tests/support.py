"""Shared test helpers: data folders and the test session."""

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

FLEET_TABLES = [
    "hosts", "keytab_entries", "principal_keys", "service_logs", "log_lines", "probe_results",
    "process_metrics", "config_entries", "query_runs", "lock_snapshots", "tickets", "incident_events",
]


def data_dir(scale: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, scale)


def make_session():
    from clusterlens.session import build_session

    s = build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="clusterlens-test-"),
            "spark.driver.memory": "4g",
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    return s
