"""String normalisation used across log analysis and audits."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Levels that mark an event as an error (compared trimmed and upper-cased).
ERROR_LEVELS = ("ERROR", "FATAL")


def is_error_level(level: Column) -> Column:
    """True when the trimmed, upper-cased level is ERROR or FATAL; NULL level is not an error."""
    return F.coalesce(F.upper(F.trim(level)).isin(*ERROR_LEVELS), F.lit(False))


def norm_space_lower(text: Column) -> Column:
    """Lower-case text with every run of white space collapsed to one space."""
    return F.lower(F.regexp_replace(text, r"\s+", " "))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def norm_name(name: Column) -> Column:
    """Host or realm name compared without case and without one trailing dot."""
    return F.regexp_replace(F.lower(name), r"\.$", "")


def first_word(text: Column) -> Column:
    """First white-space separated word, upper-cased (empty string when none)."""
    return F.upper(F.regexp_extract(text, r"^\s*(\S+)", 1))
