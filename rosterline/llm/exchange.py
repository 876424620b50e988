"""Aggregate records by key and return a one-byte reply per record to its sender.

Each reducer (``owner``) handles a key range, and records are shuffled as packed arrays. With few
reducers, senders message each one directly. With millions, each message would hold only a key or
two, and the reducer for a hot key would receive one from every sender. In that case, records go
through combiners, which pre-aggregate by key and repack them. The number of messages per task then
grows only with the square root of the corpus size.
"""

from dataclasses import dataclass
from math import isqrt
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from rosterline.llm import arrays

MESSAGES = "sender long, receiver long, payload binary"

# Up to this many reducers, a text block still has dozens of keys per reducer.
MOST_DIRECT_OWNERS = 8192


class Aggregator(Protocol):
    """Defines a record type, how to merge records by key, and how to compute their replies."""

    dtype: np.dtype

    def ranks(self, records: np.ndarray) -> np.ndarray:
        """Return the zero-based dense rank of each record's key."""

    def merge(self, records: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Merge the records into one per rank. The results may be merged again."""

    def answer(self, records: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return one unsigned byte per record, given the global aggregate for its key."""


@dataclass(frozen=True)
class DirectRoute:
    """Routes records directly from senders to reducers in a single shuffle."""

    topic: Aggregator
    owners: int

    def send(
        self, sender: int, keys: np.ndarray, records: np.ndarray
    ) -> pa.RecordBatch:
        """Build a sender's messages on the executor. The 64-bit keys must be sorted ascending."""
        return _build_messages(sender, _assign_reducers(keys, self.owners), records)

    def replies(self, requests: DataFrame) -> DataFrame:
        """Return each message with its records replaced by their reply bytes."""
        aggregator = self.topic

        def reduce_messages(messages: pa.Table) -> pa.Table:
            offsets, records = arrays.unpack(messages["payload"], aggregator.dtype)
            return _build_replies(
                messages,
                offsets,
                aggregator.answer(records, _aggregate_by_key(aggregator, records)),
            )

        return requests.groupBy("receiver").applyInArrow(reduce_messages, MESSAGES)


@dataclass(frozen=True)
class RelayedRoute:
    """Routes records through combiners for two-stage aggregation.

    Senders are grouped into bands and reducers into regions, with one combiner per (band, region).
    """

    topic: Aggregator
    owners: int

    def send(
        self, sender: int, keys: np.ndarray, records: np.ndarray
    ) -> pa.RecordBatch:
        """Build a sender's messages on the executor. The 64-bit keys must be sorted ascending."""
        tagged_records = np.empty(len(keys), self._letter)
        region, tagged_records["owner"] = np.divmod(
            _assign_reducers(keys, self.owners), self._width
        )
        tagged_records["record"] = records
        return _build_messages(sender, region, tagged_records)

    def replies(self, requests: DataFrame) -> DataFrame:
        """Return each message with its records replaced by their reply bytes."""
        aggregator, region_size = self.topic, self._width

        def combine_messages(messages: pa.Table) -> pa.Table:
            _, records, ranks, reducers = self._open(messages)
            band = messages["band"][0].as_py()
            region = messages["receiver"][0].as_py()
            return pa.table(
                _build_messages(
                    band,
                    region * region_size + reducers,
                    aggregator.merge(records, ranks),
                )
            )

        def reduce_messages(messages: pa.Table) -> pa.Table:
            offsets, records = arrays.unpack(messages["payload"], aggregator.dtype)
            return _build_replies(
                messages, offsets, _aggregate_by_key(aggregator, records)
            )

        def reply_to_senders(messages: pa.Table, aggregates: pa.Table) -> pa.Table:
            offsets, records, ranks, _ = self._open(messages)
            totals = arrays.unpack(
                aggregates.sort_by("owner")["totals"], aggregator.dtype
            )[1]
            return _build_replies(
                messages, offsets, aggregator.answer(records, totals[ranks])
            )

        banded = requests.withColumn("band", pmod(xxhash64("sender"), lit(region_size)))
        combiners = banded.groupBy("band", "receiver")
        reducers = combiners.applyInArrow(combine_messages, MESSAGES).groupBy(
            "receiver"
        )
        aggregates = reducers.applyInArrow(reduce_messages, MESSAGES).toDF(
            "band", "owner", "totals"
        )
        aggregates = aggregates.withColumn("region", expr(f"owner DIV {region_size}"))
        return combiners.cogroup(aggregates.groupBy("band", "region")).applyInArrow(
            reply_to_senders, MESSAGES
        )

    @property
    def _width(self) -> int:
        """The number of reducers per region. Using as many bands balances combiner and reducer load."""
        return isqrt(self.owners)

    @property
    def _letter(self) -> np.dtype:
        """The dtype of a record tagged with its reducer's index within the region."""
        return np.dtype([("owner", np.uint16), ("record", self.topic.dtype)])

    def _open(self, messages: pa.Table) -> tuple[np.ndarray, ...]:
        """Unpack a combiner's messages into offsets, records, ranks and each rank's reducer.

        Records are ranked by (reducer, key). Ranks do not depend on message order, so the combine
        and reply stages compute the same ones.
        """
        offsets, tagged_records = arrays.unpack(messages["payload"], self._letter)
        records = tagged_records["record"].copy()
        sort_keys = (tagged_records["owner"].astype(np.int64) << 32) | self.topic.ranks(
            records
        )
        distinct, ranks = np.unique(sort_keys, return_inverse=True)
        return offsets, records, ranks, distinct >> 32


def route(aggregator: Aggregator, num_reducers: int) -> DirectRoute | RelayedRoute:
    """Choose the cheaper routing strategy for the given number of reducers."""
    return (DirectRoute if num_reducers <= MOST_DIRECT_OWNERS else RelayedRoute)(
        aggregator, num_reducers
    )


def _assign_reducers(keys: np.ndarray, num_reducers: int) -> np.ndarray:
    return (((keys >> 32) * num_reducers) >> 32).astype(np.int64)


def _aggregate_by_key(aggregator: Aggregator, records: np.ndarray) -> np.ndarray:
    ranks = aggregator.ranks(records)
    return aggregator.merge(records, ranks)[ranks]


def _build_messages(
    sender: int, receivers: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    starts = np.flatnonzero(arrays.run_starts(receivers))
    return pa.record_batch(
        {
            "sender": np.full(len(starts), sender),
            "receiver": receivers[starts],
            "payload": arrays.pack(np.append(starts, len(records)), records),
        }
    )


def _build_replies(
    messages: pa.Table, offsets: np.ndarray, values: np.ndarray
) -> pa.Table:
    addresses = messages.select(["sender", "receiver"])
    return addresses.append_column("payload", arrays.pack(offsets, values))
