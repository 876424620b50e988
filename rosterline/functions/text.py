"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    rlike,
    substr,
    substring,
    transform,
    trim,
    upper,
    when,
)

_WORD_CHAR_CLASS = r"\p{L}\p{Nd}"
# Matches ASCII text where no letter follows punctuation, so initcap capitalises it correctly.
_PLAIN_WORDS_PATTERN = r"(?:[\p{Alnum} ]++|\p{Punct}(?!\p{Alpha}))*+"


def matches_whole(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces. Other whitespace is not blank."""
    return coalesce(trim(text), lit("")) == ""


def digits_only(text: Column | str) -> Column:
    """Remove all characters except ASCII digits. The result may be empty."""
    return regexp_replace(text, "[^0-9]+", "")


def identifier_digits(text: Column | str) -> Column:
    """Extract the ASCII digits from an identifier, returning null if there are none."""
    return nullif(digits_only(text), lit(""))


def title_case(text: Column | str) -> Column:
    """Capitalise every run of letters and digits: ``O'NEIL-JONES`` becomes ``O'Neil-Jones``.

    Spark's ``initcap`` starts words only after spaces. It serves the many values for which that
    makes no difference; the others are taken apart into runs.
    """

    def capitalise_token(token: Column) -> Column:
        word = concat(upper(substring(token, 1, 1)), lower(substr(token, lit(2))))
        return when(token.rlike(rf"\A[{_WORD_CHAR_CLASS}]"), word).otherwise(token)

    tokens = regexp_extract_all(
        text, lit(f"[{_WORD_CHAR_CLASS}]+|[^{_WORD_CHAR_CLASS}]+"), 0
    )
    return when(matches_whole(text, _PLAIN_WORDS_PATTERN), initcap(text)).otherwise(
        array_join(transform(tokens, capitalise_token), "")
    )
