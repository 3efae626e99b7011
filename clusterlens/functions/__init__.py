"""Column expressions shared by the operators. All of them are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from clusterlens.functions.text import is_error_level, norm_name, norm_space_lower, first_word
from clusterlens.functions.time import seconds_between, utc_day, utc_hour, utc_minute, ts_lit

__all__ = [
    "is_error_level",
    "norm_name",
    "norm_space_lower",
    "first_word",
    "seconds_between",
    "utc_day",
    "utc_hour",
    "utc_minute",
    "ts_lit",
]
