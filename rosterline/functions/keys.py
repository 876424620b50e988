"""Deterministic hash keys."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5

# Separator and null placeholder used in the hash input. Existing stored keys depend on both.
KEY_SEPARATOR = "-"
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def key_text(*parts: Column | str) -> Column:
    """Concatenate the key parts into a non-null string."""
    columns = [col(part) if isinstance(part, str) else part for part in parts]
    strings = [
        coalesce(column.cast("string"), lit(NULL_KEY_PART)) for column in columns
    ]
    return concat_ws(KEY_SEPARATOR, *strings)


def surrogate_key(*parts: Column | str) -> Column:
    """Return the MD5 hex digest of ``key_text(*parts)``.

    Parts that concatenate to the same string, such as ``("a-b", "c")`` and ``("a", "b-c")``, collide.
    """
    return md5(key_text(*parts))
