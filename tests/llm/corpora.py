"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row block size kept record count digest rank shard sender fingerprint found key lot target host
    group words score stream payload path rule coded epoch is_suspect n_words sha256 fit
    record.text _0
""".split()

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    " one ",
    "one two",
    "no\u00a0break\u2003em\x1cfield\x85next\u2028line",
    "ÉCOLE école İstanbul ß ǅ 漢字 🙂 ▁mark \x00 nul",
    "12 34 !!! ### <&>",
    "la " * 300,
    "tick tock " * 120,
    "x" * 5000,
]


def split_words(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.encode().lower().decode()


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders null ids last."""
    return doc_id is None, doc_id or 0


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words, heavily skewed toward the low-numbered ones."""
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"e{rng.random()}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def make_edge_case_rows(texts: list[str | None], seed: int = 0) -> list[tuple]:
    """Build (id, text) rows from ``texts``, the edge-case texts and one very long text.

    Some ids are null, negative or duplicated.
    """
    rng = random.Random(seed)
    texts = [*texts, *EDGE_CASE_TEXTS, generate_text(rng, 60_000)]
    ids = rng.sample(range(-20, 3 * len(texts)), len(texts))
    rows = list(zip(ids, texts))
    rows += [
        rows[0],
        rows[1],
        (None, texts[2]),
        (None, generate_text(rng, 70)),
        (ids[3], texts[4]),
    ]
    rng.shuffle(rows)
    return rows


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (id, text[, lang, source]) rows and add the conflicting columns."""
    padded = [(*row, *[None] * (5 - len(row))) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(padded, DOCUMENT_SCHEMA).coalesce(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
