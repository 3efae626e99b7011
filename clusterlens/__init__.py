"""clusterlens: fleet operations analytics for Kerberos-secured Hadoop-style clusters.

Operators take and return Spark DataFrames and are built from Spark's own
DataFrame and Structured Streaming operations, so the same code runs on a
laptop session and on a large cluster:

- ``clusterlens.sources``   readers for the fleet tables and raw log files
- ``clusterlens.functions`` column expressions shared by operators
- ``clusterlens.operators`` audits, log analysis, monitoring, diagnostics
- ``clusterlens.plans``     whole jobs that read tables and write results
- ``clusterlens.streaming`` continuous versions of the monitoring jobs
"""

__version__ = "0.1.0"
