import hashlib
import itertools
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rosterline import functions as fn


def evaluate(spark, function, inputs, schema="a string"):
    df = spark.createDataFrame(
        [i if isinstance(i, tuple) else (i,) for i in inputs], schema
    )
    return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            fn.title_case,
            {
                "O'NEIL-JONES": "O'Neil-Jones",
                "3RD st.paul": "3rd St.Paul",
                "12 ELM DR. #4B": "12 Elm Dr. #4b",
                "\téva\u00a0ŁUK": "\tÉva\u00a0Łuk",
                "a_b": "A_B",
                "ⓐ Ⓐ": "ⓐ Ⓐ",
                "": "",
                None: None,
            },
        ),
        (fn.digits_only, {"(555) 01-0": "555010", "n/a": "", "１２3": "3", None: None}),
        (fn.identifier_digits, {"NPI-007": "007", "n/a": None, "": None, None: None}),
        (fn.is_blank, {None: True, "": True, "  ": True, "\t": False, " x ": False}),
        (
            fn.parse_int,
            {"007": 7, " +7 ": 7, "-2147483648": -(2**31), "0" * 40 + "1": 1}
            | dict.fromkeys(
                ["2147483648", "1.0", "1e2", "7\n", "\t7", "+ 7", "７", "", "-", None]
            ),
        ),
        (
            fn.parse_timestamp,
            {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
            | dict.fromkeys(
                ["2026-02-29 00:00:00", "2026-01-01 24:00:00", "2026-01-01 23:59:60"]
            )
            | dict.fromkeys(
                ["2026-1-1 00:00:00", "2026-01-01T00:00:00", "0000-01-01 00:00:00"]
            )
            | dict.fromkeys([" 2026-01-01 00:00:00", "2026-01-01", None]),
        ),
        (
            lambda text: fn.matches_whole(text, "a|b"),
            {"a": True, "a\n": False, "ab": False},
        ),
    ],
)
def test_known_values(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("aZ9 .'-_\n\tßéİǆ²٣\u0301𝐀", max_size=12), min_size=60, max_size=60
    )
)
def test_title_case_capitalises_each_alphanumeric_run(spark, texts):
    def reference_title_case(text):
        runs = itertools.groupby(text, lambda c: c.isalpha() or c.isdecimal())
        tokens = [(is_word, "".join(run)) for is_word, run in runs]
        return "".join(
            t[0].upper() + t[1:].lower() if is_word else t for is_word, t in tokens
        )

    assert evaluate(spark, fn.title_case, texts) == [
        reference_title_case(text) for text in texts
    ]


def test_surrogate_key_hashes_concatenated_parts(spark):
    parts = [("a-b", "c", 1), ("a", "b-c", 1), (None, "é", 2)]
    texts = ["a-b-c-1", "a-b-c-1", f"{fn.keys.NULL_KEY_PART}-é-2"]
    keys = evaluate(spark, fn.surrogate_key, parts, "a string, b string, c int")
    assert keys == [hashlib.md5(text.encode()).hexdigest() for text in texts]


def test_rounded_ratio_rounds_half_up_without_double_rounding(spark):
    counts = [(1, 32), (4_999, 10**8), (5_000, 10**8), (2, 3), (2**62, 2**63 - 1)]
    expected = [
        float(
            (Decimal(numerator) / denominator).quantize(
                Decimal("0.0001"), ROUND_HALF_UP
            )
        )
        for numerator, denominator in counts
    ]
    ratios = evaluate(spark, fn.rounded_ratio, [*counts, (0, 0)], "a long, b long")
    assert ratios == [*expected, None]


def test_time_arithmetic_ignores_daylight_saving(spark):
    start = datetime(2026, 3, 8, 1)
    before = fn.timestamp(start)
    after = fn.timestamp(start + timedelta(days=1, microseconds=9))
    df = spark.range(1).select(
        fn.seconds_between(before, after),
        fn.microseconds(after) - fn.microseconds(before),
        fn.microseconds(fn.timestamp(datetime.min)),
    )
    assert tuple(df.first()) == (86_400.000009, 86_400_000_009, -62_135_596_800_000_000)
