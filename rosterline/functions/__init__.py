"""Column expressions that use only Spark built-in functions, with no Python UDFs."""

from rosterline.functions.keys import key_text, surrogate_key
from rosterline.functions.numbers import parse_int, rounded_ratio
from rosterline.functions.text import (
    digits_only,
    identifier_digits,
    is_blank,
    matches_whole,
    title_case,
)
from rosterline.functions.times import (
    days_between,
    hours_between,
    microseconds,
    month_of,
    parse_timestamp,
    seconds_between,
    timestamp,
)

__all__ = [
    "days_between",
    "digits_only",
    "hours_between",
    "identifier_digits",
    "is_blank",
    "key_text",
    "matches_whole",
    "microseconds",
    "month_of",
    "parse_int",
    "parse_timestamp",
    "rounded_ratio",
    "seconds_between",
    "surrogate_key",
    "timestamp",
    "title_case",
]
