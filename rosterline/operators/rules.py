"""Row-level validation rules that record a reason code for every failure."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, col, concat_ws, split, when

from rosterline.operators.reshape import with_column_evaluated_once

REASON_SEPARATOR = "|"


@dataclass(frozen=True, eq=False)
class Rule:
    """A reason code and its failure condition. A row passes if the condition evaluates to null."""

    code: str
    fails_when: Column

    def __post_init__(self):
        if not self.code or REASON_SEPARATOR in self.code:
            raise ValueError(f"{self.code!r} cannot serve as a reason code")

    @cached_property
    def reason(self) -> Column:
        """The reason code for rows that fail the rule, otherwise null."""
        return when(self.fails_when, self.code)


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate all rules on every row without dropping any rows.

    Adds the codes of failed rules, in rule order, as a delimited string (``reject_reason_text``)
    and an array (``reject_reasons``), plus an ``is_valid_record`` flag. These are never null.
    """
    failed_codes = concat_ws(REASON_SEPARATOR, *[rule.reason for rule in rules])
    validated_df = with_column_evaluated_once(df, "reject_reason_text", failed_codes)
    reason_text = col("reject_reason_text")
    return validated_df.withColumns(
        {
            "reject_reasons": reason_codes(reason_text),
            "is_valid_record": reason_text == "",
        }
    )


def reason_codes(reason_text: Column) -> Column:
    """Split a delimited reason string into an array of reason codes."""
    return array_remove(split(reason_text, f"[{REASON_SEPARATOR}]"), "")


def split_valid(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(valid, invalid)`` DataFrames. Every row is in exactly one of them."""
    is_valid = col("is_valid_record")
    return validated_df.filter(is_valid), validated_df.filter(~is_valid)
