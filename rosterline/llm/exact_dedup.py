"""Exact deduplication that shuffles text only for duplicate candidates.

Based on Sanders, Schlag and Müller, "Communication efficient algorithms for fundamental big data
problems" (2013). Each partition sorts short fingerprints of its texts and sends them, Golomb-coded,
to the reducer (``owner``) for each range. Reducers reply with one bit per fingerprint indicating
whether it is duplicated. Only those candidates are shuffled and compared byte by byte.

Texts are duplicates if they are identical after collapsing consecutive whitespace to one space.
Null and empty texts are all duplicates of each other.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rosterline.llm import arrays, golomb
from rosterline.llm.expressions import doc_id_sort_key, text_or_empty
from rosterline.llm.side_tables import SideTable, write_side_table
from rosterline.operators.joins import lookup_join
from rosterline.session import materialize

_FINGERPRINTS_PER_REDUCER = 1_000_000


def duplicate_groups(docs: DataFrame, false_alarms: float = 0.001) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Exactly one row per group is ``kept``: the one with the lowest id, with ties broken arbitrarily.
    ``false_alarms`` is the false positive rate, the fraction of unique texts shuffled unnecessarily.
    It trades fingerprint size against shuffle volume and does not affect the result.
    """
    flagged = _flag_duplicate_candidates(
        docs.select("doc_id", _normalized_text().alias("text")), false_alarms
    )
    hashed = materialize(
        flagged.select(
            "doc_id",
            monotonically_increasing_id().alias("row"),
            sha2("text", 256).alias("text_sha256"),
            "is_suspect",
            when(col("is_suspect"), col("text")).alias("text"),
        )
    )
    candidates = hashed.filter("is_suspect")
    groups = candidates.groupBy("text_sha256", "text").agg(
        F.min(doc_id_sort_key("row")).alias("first"), count("*").alias("group_size")
    )
    verified = lookup_join(
        candidates.drop("text"), groups.drop("text"), ["text_sha256"], "inner"
    )
    unique = hashed.filter("NOT is_suspect").drop("text")
    singletons = unique.withColumns(
        {"first": doc_id_sort_key("row"), "group_size": lit(1).cast("long")}
    )
    return verified.unionByName(singletons).select(
        "doc_id",
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("first.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, false_alarms: float = 0.001) -> DataFrame:
    """Deduplicate documents, returning the rows ``duplicate_groups`` keeps with all their columns."""
    normalized = docs.select(
        "doc_id", _normalized_text().alias("text"), struct("*").alias("record")
    )
    flagged = _flag_duplicate_candidates(normalized, false_alarms)
    groups = flagged.filter("is_suspect").groupBy("text")
    deduplicated = groups.agg(
        min_by("record", doc_id_sort_key("record.text")).alias("record")
    )
    return (
        flagged.filter("NOT is_suspect")
        .select("record.*")
        .union(deduplicated.select("record.*"))
    )


def _normalized_text() -> Column:
    # The pattern skips single spaces to avoid a replacement for nearly every word.
    return regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " ")


def _flag_duplicate_candidates(df: DataFrame, false_alarms: float) -> DataFrame:
    """Add ``is_suspect``, which is false only if no other row has the same ``text``.

    This rescans the input. A row that moves to another partition between scans gets the same result
    from its reducer, so the flag does not depend on input partitioning or task retries.
    """
    if not 0 < false_alarms <= 1:
        raise ValueError("false_alarms must be above 0 and at most 1")
    num_rows = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_reducers = max(parallelism, num_rows // _FINGERPRINTS_PER_REDUCER)
    range_size = min(int(num_rows / false_alarms), 2**62) // num_reducers + 1
    hashed = df.withColumns(
        {
            "sender": spark_partition_id(),
            "fingerprint": pmod(xxhash64("text"), lit(num_reducers * range_size)),
        }
    )
    requests = materialize(
        hashed.select("sender", "fingerprint").mapInArrow(
            lambda batches: _encode_fingerprint_messages(batches, range_size),
            "sender long, owner long, payload binary",
        )
    )
    outbox = write_side_table(requests, "sender")
    inbox = write_side_table(
        requests.groupBy("owner").applyInArrow(
            _build_duplicate_replies, requests.schema
        ),
        "sender",
    )

    @arrow_udf("boolean")
    def is_candidate(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        read_results = cache(partial(_read_fingerprint_results, outbox, inbox))
        for senders, fingerprints in batches:
            sent, duplicates = read_results(senders[0].as_py())
            values = fingerprints.to_numpy()
            is_duplicate = _isin_sorted(values, duplicates)
            for reducer_id in np.unique(
                values[~_isin_sorted(values, sent)] // range_size
            ).tolist():
                for message in inbox.part(_fallback_address(reducer_id))[
                    "payload"
                ].to_pylist():
                    is_duplicate |= _isin_sorted(values, golomb.decode(message))
            yield pa.array(is_duplicate)

    return hashed.withColumn("is_suspect", is_candidate("sender", "fingerprint"))


def _encode_fingerprint_messages(
    batches: Iterator[pa.RecordBatch], range_size: int
) -> Iterator[pa.RecordBatch]:
    """Encode a partition's fingerprints as one Golomb-coded message per destination reducer."""
    batches = list(batches)
    if not batches:
        return
    partition = pa.Table.from_batches(batches)
    distinct, counts = np.unique(
        partition["fingerprint"].to_numpy(), return_counts=True
    )
    # Send at most two copies of each fingerprint, which is enough to detect a duplicate.
    values = np.repeat(distinct, np.minimum(counts, 2))
    reducer_ids, starts = np.unique(values // range_size, return_index=True)
    yield pa.record_batch(
        {
            "sender": np.full(len(reducer_ids), partition["sender"][0].as_py()),
            "owner": reducer_ids,
            "payload": [golomb.encode(chunk) for chunk in np.split(values, starts[1:])],
        }
    )


def _build_duplicate_replies(messages: pa.Table) -> pa.Table:
    """Reply to each of a reducer's messages with a bitmap of its duplicate fingerprints.

    An extra fallback reply lists all the duplicates, for rows that change partition between scans.
    """
    decoded = [golomb.decode(payload) for payload in messages["payload"].to_pylist()]
    values = np.concatenate(decoded)
    distinct, inverse, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    ends = arrays.lengths_to_offsets([len(fingerprints) for fingerprints in decoded])[
        1:-1
    ]
    bitmaps = [
        np.packbits(bits).tobytes() for bits in np.split(counts[inverse] > 1, ends)
    ]
    reducer_id = messages["owner"][0].as_py()
    return pa.table(
        {
            "sender": [*messages["sender"].to_pylist(), _fallback_address(reducer_id)],
            "owner": [reducer_id] * (len(bitmaps) + 1),
            "payload": [*bitmaps, golomb.encode(distinct[counts > 1])],
        }
    )


def _fallback_address(reducer_id: int) -> int:
    """Return the key of a reducer's fallback reply. It is negative to avoid colliding with partition ids."""
    return -1 - reducer_id


def _read_fingerprint_results(
    outbox: SideTable, inbox: SideTable, sender: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints a partition sent and the duplicates among them, both sorted ascending."""
    messages, bitmaps = (
        table.part(sender).sort_by("owner")["payload"] for table in (outbox, inbox)
    )
    sent = [np.empty(0, np.int64)]
    duplicates = [np.empty(0, np.int64)]
    for message, bitmap in zip(messages.to_pylist(), bitmaps.to_pylist(), strict=True):
        sent.append(golomb.decode(message))
        bits = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(sent[-1]))
        duplicates.append(sent[-1][bits == 1])
    return np.concatenate(sent), np.concatenate(duplicates)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.searchsorted(values) < sorted_values.searchsorted(
        values, "right"
    )
