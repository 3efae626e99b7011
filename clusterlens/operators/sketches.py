"""Cheap fleet-wide estimates: distinct counts and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.functions.time import utc_day
from clusterlens.operators.logs import distinct_events


def distinct_principals_approx(service_logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct principals per host and UTC day (HyperLogLog with relative error ``rsd``).

    Repeated deliveries cannot change a distinct count, so the raw table is
    sketched directly, without a de-duplicating shuffle. A sketch lists the few
    principals of a quiet host, nearly exactly, and takes its full size only
    for busy ones, so memory and shuffle follow the events, not the number of
    hosts and days. Principals go in as hashes, since sketches skip empty text.
    """
    registers = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    ev = service_logs.where(F.col("principal").isNotNull())
    sketch = F.hll_sketch_agg(F.xxhash64("principal"), registers)
    return ev.groupBy("host", utc_day(F.col("ts")).alias("day")).agg(F.hll_sketch_estimate(sketch).alias("principals_est"))


def heavy_principals(service_logs: DataFrame, share: float = 0.01) -> DataFrame:
    """Principals behind at least ``share`` of all events (one row per event_id).

    Counting is an aggregation combined map-side, so a principal holding a large
    share of the events costs one partial count per partition. The reported
    count is exact, which satisfies any heavy-hitter error bound.
    """
    ev = distinct_events(service_logs, ["principal"], where=F.col("principal").isNotNull())
    counts = ev.groupBy("principal").agg(F.count("*").alias("est_events"))
    total = ev.agg(F.count("*")).scalar()
    return counts.where(F.col("est_events") >= F.lit(share) * total).select("principal", "est_events")
