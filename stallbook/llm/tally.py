"""Corpus-wide aggregation of hashed key counts, with the totals returned to each block that emitted the key.

This is a group-by and a join back, implemented on packed arrays. Each block pre-aggregates its counts, so a hot key
costs one entry per block, and range-partitions its keys across shards. Each shard sums the counts and replies with
only the totals, in request order. There are as many shards as blocks, so each holds about one block's worth of keys.

With more than `fan_out` blocks, relays merge the requests of `fan_out` senders and forward them to narrower key
ranges. This avoids tiny messages and limits each group to about `fan_out` rows, regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.blocks import Block, WordBlocks, pack_matrix, unpack_matrix
from stallbook.llm.staging import stage

FAN_OUT = 512

_REQUEST_SCHEMA = "sender long, shard long, keys binary, counts binary"
_REPLY_SCHEMA = "sender long, shard long, totals binary, entries long"

# Two matrices with one column per key occurrence: the key's 64-bit parts, and its increment for each total.
KeyCounts = tuple[np.ndarray, np.ndarray]


def aggregate_key_counts(
    blocks: WordBlocks,
    get_key_counts: Callable[[Block], KeyCounts],
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Sum counts by key and return a `reply` for each `block` that emits keys. Read it with `decode_totals`.

    An occurrence whose first count is positive inserts its key into the index. Other occurrences only probe the
    index: they add their counts if the key is present and receive zeros if it is not. The `entries` column sums to
    the number of keys in the index.
    """
    num_shards = max(1, min(blocks.count, fan_out))
    requests = blocks.map(
        lambda block: _build_requests(block.number, *get_key_counts(block), num_shards),
        _REQUEST_SCHEMA,
    )
    replies = _route_requests(requests, blocks.count, num_shards, fan_out)
    return stage(
        replies.groupBy(F.col("sender").alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("shard", "totals")))["totals"].alias(
                "reply"
            ),
            F.sum("entries").alias("entries"),
        )
    )


def decode_totals(keys: np.ndarray, reply: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a block's reply into totals per key occurrence. `keys` must match the keys that the block emitted."""
    return _concat_as_int64(unpack_matrix(part.as_py()) for part in reply).take(
        _unique_with_inverse(keys)[1], axis=1
    )


def _route_requests(
    requests: DataFrame, num_senders: int, num_shards: int, fan_out: int
) -> DataFrame:
    if num_senders <= fan_out:
        return requests.groupBy("shard").applyInArrow(
            _aggregate_requests, _REPLY_SCHEMA
        )
    num_relays = math.ceil(num_senders / fan_out)
    num_splits = min(num_relays, fan_out)

    def forward_requests(received: pa.Table) -> pa.Table:
        keys, counts, _ = _decode_requests(received)
        return pa.table(
            _build_requests(
                received["relay"][0].as_py(), keys, counts, num_shards * num_splits
            )
        )

    def forward_replies(received: pa.Table, replies: pa.Table) -> pa.Table:
        keys, _, sizes = _decode_requests(received)
        totals = decode_totals(keys, replies.sort_by("part")["totals"])
        return _build_reply(
            received, totals, sizes, replies["entries"].to_numpy().sum()
        )

    relay_groups = stage(
        requests.withColumn("relay", F.pmod(F.xxhash64("sender"), F.lit(num_relays)))
    ).groupBy("shard", "relay")
    replies = _route_requests(
        relay_groups.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        num_relays,
        num_shards * num_splits,
        fan_out,
    ).selectExpr(
        f"shard div {num_splits} AS shard",
        "sender AS relay",
        "shard AS part",
        "totals",
        "entries",
    )
    return relay_groups.cogroup(stage(replies).groupBy("shard", "relay")).applyInArrow(
        forward_replies, _REPLY_SCHEMA
    )


def _build_requests(
    sender: int, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> dict[str, list]:
    unique_keys, inverse = _unique_with_inverse(keys)
    sums = _sum_by_slot(counts, inverse)
    shard_ids = (unique_keys[0] >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(
        32
    )
    starts = np.flatnonzero(_differs_from_previous(shard_ids[None]))
    ranges = [slice(start, stop) for start, stop in zip(starts, [*starts[1:], None])]
    return {
        "sender": [sender] * len(ranges),
        "shard": shard_ids[starts].tolist(),
        # Delta-encode the sorted keys, since the deltas are smaller than the keys.
        "keys": [
            pack_matrix(np.diff(unique_keys[:, span], prepend=np.uint64(0)))
            for span in ranges
        ],
        "counts": [pack_matrix(sums[:, span]) for span in ranges],
    }


def _aggregate_requests(received: pa.Table) -> pa.Table:
    keys, counts, sizes = _decode_requests(received)
    index = np.sort(keys[0][counts[0] > 0])
    in_index = counts[0] > 0
    if len(index):
        probes = keys[0][~in_index]
        in_index[~in_index] = (
            index.take(np.searchsorted(index, probes), mode="clip") == probes
        )
    _, inverse = _unique_with_inverse(keys.compress(in_index, axis=1))
    sums = _sum_by_slot(counts.compress(in_index, axis=1), inverse)
    totals = np.zeros(counts.shape, np.int64)
    for totals_row, sums_row in zip(totals, sums):
        totals_row[in_index] = sums_row[inverse]
    return _build_reply(received, totals, sizes, np.count_nonzero(sums[0]))


def _decode_requests(received: pa.Table) -> tuple[np.ndarray, np.ndarray, list[int]]:
    keys = [
        np.cumsum(unpack_matrix(deltas.as_py()), axis=1, dtype=np.uint64)
        for deltas in received["keys"]
    ]
    counts = _concat_as_int64(
        unpack_matrix(part.as_py()) for part in received["counts"]
    )
    return np.hstack(keys), counts, [part.shape[1] for part in keys]


def _build_reply(
    received: pa.Table, totals: np.ndarray, sizes: list[int], num_entries: int
) -> pa.Table:
    parts = [
        pack_matrix(part) for part in np.split(totals, np.cumsum(sizes)[:-1], axis=1)
    ]
    entry_counts = [int(num_entries)] + [0] * (len(parts) - 1)
    return pa.table(
        {
            "sender": received["sender"],
            "shard": received["shard"],
            "totals": parts,
            "entries": entry_counts,
        }
    )


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique keys in ascending order and the index of each input key among them."""
    order = np.argsort(keys[0])
    sorted_keys = keys.take(order, axis=1)
    is_new = _differs_from_previous(sorted_keys)
    # A full lexicographic sort is several times slower and only needed when different keys share their first part.
    if len(keys) > 1 and (is_new != _differs_from_previous(sorted_keys[:1])).any():
        order = np.lexsort(keys[::-1])
        sorted_keys = keys.take(order, axis=1)
        is_new = _differs_from_previous(sorted_keys)
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_new) - 1
    return sorted_keys.compress(is_new, axis=1), inverse


def _differs_from_previous(keys: np.ndarray) -> np.ndarray:
    differs = np.ones(keys.shape[1], bool)
    differs[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    return differs


def _sum_by_slot(counts: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return np.array([np.bincount(slots, row) for row in counts], np.int64)


def _concat_as_int64(parts: Iterable[np.ndarray]) -> np.ndarray:
    return np.hstack([part.astype(np.int64) for part in parts])
