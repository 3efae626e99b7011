"""The fleet's error-code dictionary and the expressions that apply it.

The dictionary is a short, fixed list, so classification compiles it into one
CASE expression evaluated inside the scan stage: no join, no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.functions.text import norm_space_lower

#: Error codes in priority order: (code, phrase, category, root cause, fix).
#: A message gets the first code whose phrase it contains (case and white-space
#: runs ignored). UNKNOWN has no category and no explanation.
ERROR_DICTIONARY = [
    ("SKEW", "clock skew too great", "environment", "clock drift", "sync the host clock"),
    ("NO_CREDS", "no valid credentials", "credentials", "no ticket", "log in again or renew"),
    ("KVNO", "key version", "credentials", "stale keytab", "re-export the keytab"),
    ("NO_SERVER", "not found in realm database", "naming", "unknown service principal", "check the FQDN and principal"),
    ("TRUST", "cross-realm", "trust", "no trust path", "check cross-realm keys"),
    ("HTTP_401", "http 401", "credentials", "no SPNEGO ticket", "log in again"),
    ("OOM", "outofmemoryerror", "environment", "memory exhausted", "check for a leak"),
    ("PREAUTH", "pre-authentication failed", "credentials", "wrong key or password", "reset the key"),
]

UNKNOWN_CODE = "UNKNOWN"

#: Diagnosis rules: (rule_id, symptom codes that must all be observed, root cause).
SYMPTOM_RULES = [
    (1, ("SKEW", "NO_CREDS"), "clock drift"),
    (2, ("NO_SERVER", "TRUST", "HTTP_401"), "bad DNS"),
    (3, ("OOM",), "memory leak"),
    (4, ("KVNO", "NO_CREDS"), "stale keytab"),
    (5, ("PREAUTH",), "wrong key"),
]


def error_code(message: Column, dictionary: Sequence[tuple] = ERROR_DICTIONARY) -> Column:
    """Code of the first dictionary phrase found in ``message``, else UNKNOWN."""

    def first_found(text: Column) -> Column:
        out = F.lit(UNKNOWN_CODE)
        for entry in reversed(dictionary):
            code, phrase = entry[0], entry[1]
            out = F.when(text.contains(" ".join(phrase.lower().split())), F.lit(code)).otherwise(out)
        return out

    # A lambda's argument is computed once; written out, each phrase would normalise the message anew.
    return F.get(F.transform(F.array(norm_space_lower(message)), first_found), F.lit(0))


def _lookup(code: Column, field: int, dictionary: Sequence[tuple]) -> Column:
    out = F.lit(None).cast("string")
    for entry in dictionary:
        out = F.when(code == entry[0], F.lit(entry[field])).otherwise(out)
    return out


def error_category(code: Column, dictionary: Sequence[tuple] = ERROR_DICTIONARY) -> Column:
    return _lookup(code, 2, dictionary)


def error_root_cause(code: Column, dictionary: Sequence[tuple] = ERROR_DICTIONARY) -> Column:
    return _lookup(code, 3, dictionary)


def error_fix(code: Column, dictionary: Sequence[tuple] = ERROR_DICTIONARY) -> Column:
    return _lookup(code, 4, dictionary)


def dictionary_frame(spark: SparkSession, dictionary: Sequence[tuple] = ERROR_DICTIONARY) -> DataFrame:
    """The dictionary as a DataFrame, for reports and joins by users."""
    return spark.createDataFrame(
        [tuple(e) for e in dictionary],
        "error_code string, phrase string, category string, root_cause string, fix string",
    )
