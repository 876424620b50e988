"""Strict parsing and exact arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import trim, try_divide, when

from rosterline.functions.text import matches_whole


def parse_int(text: Column | str) -> Column:
    """Parse a 32-bit integer, returning null for invalid input.

    Accepts ASCII digits with an optional sign and surrounding spaces.
    """
    trimmed = trim(text)
    return when(matches_whole(trimmed, "[+-]?[0-9]+"), trimmed.try_cast("int"))


def rounded_ratio(part: Column, whole: Column, places: int = 4) -> Column:
    """Return the ratio of two counts rounded half up, or null if ``whole`` is zero.

    A precision of 19 fits any count and gives the quotient enough scale to avoid double rounding.
    """
    ratio = try_divide(part.cast("decimal(19,0)"), whole.cast("decimal(19,0)"))
    return F.round(ratio, places).cast("double")
