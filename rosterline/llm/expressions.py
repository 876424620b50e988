"""Column expressions that several operators share."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
)

# In Java, \s is exactly the space and the control characters from tab to carriage return.
_WORD_PATTERN = r"\S+"


def text_or_empty(column: str = "text") -> Column:
    """The column as text, with nulls made empty."""
    return coalesce(col(column).cast("string"), lit(""))


def words(text: Column) -> Column:
    """The words of a text."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """How many words a text has."""
    return size(words(text)).cast("long")


def doc_id_sort_key(*tie_breaks: str) -> Column:
    """A value that orders documents by id with nulls last, and then by the further columns."""
    return struct(col("doc_id").isNull().alias("no_id"), "doc_id", *tie_breaks)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body``.

    A plain column may be inlined into a lambda, and is then computed again for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
