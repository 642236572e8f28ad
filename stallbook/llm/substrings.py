"""Substring deduplication using fixed-block anchors.

1. Split each document into non-overlapping anchors of half a window, so every window contains a complete anchor.
2. Build a sharded index of the anchors and probe it with every n-gram of the same length. A hit is an n-gram that
   matches an anchor and occurs at least twice, so every occurrence of a duplicate window contains a hit.
3. Expand each hit into the candidate windows that contain it. A candidate is a duplicate if another candidate has
   the same words. Overlapping or adjacent duplicates are merged into one maximal span.

Candidates are matched by 128-bit fingerprint rather than pairwise, so the number of lookups is linear, not
quadratic, in the number of documents that share a passage.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stallbook.llm.blocks import BLOCK_BYTES, Block, WordBlocks
from stallbook.llm.tally import KeyCounts, aggregate_key_counts, decode_totals
from stallbook.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    reduce_runs,
    window_hashes,
)

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, end: long>>, text string"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once, within or across documents.

    Reads `doc_id` and `text` and ignores other columns. Returns one row per input row with `doc_id`, `n_words`,
    `n_removed`, `repeats` (maximal duplicate spans as zero-based, end-exclusive word positions) and `text` (the
    remaining words joined by single spaces).

    All occurrences are removed, including the first, so duplicate rows all lose their words. A null or empty text
    has no words, and a text shorter than `window` loses none. Ids are passed through and may be null.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    blocks = WordBlocks.of(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), block_bytes
    )
    anchor_counts = aggregate_key_counts(
        blocks, lambda block: _build_anchor_probes(block.words, window)[1]
    )
    blocks = blocks.join(anchor_counts.selectExpr("block", "reply AS probed"))
    window_counts = aggregate_key_counts(
        blocks, lambda block: _build_candidate_windows(block, window)[1]
    )
    blocks = blocks.join(window_counts.selectExpr("block", "reply AS extended"))
    return blocks.map(partial(_remove_duplicate_windows, window=window), _RESULT_SCHEMA)


def _anchor_length(window: int) -> int:
    return (window + 1) // 2


def _build_anchor_probes(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, KeyCounts]:
    """Return the start, hash, anchor count (0 or 1) and occurrence count (1) of each anchor-length n-gram."""
    width = _anchor_length(window)
    starts = np.flatnonzero(words.starts_window(width))
    is_anchor = words.positions()[starts] % width == 0
    return starts, (
        window_hashes(words.hashes(), width)[starts][None],
        np.stack([is_anchor, np.ones_like(is_anchor)]),
    )


def _build_candidate_windows(block: Block, window: int) -> tuple[np.ndarray, KeyCounts]:
    """Return the start, fingerprint and occurrence count (1) of each window that contains an anchor hit."""
    words = block.words
    hits, (keys, _) = _build_anchor_probes(words, window)
    if len(hits):
        _, occurrences = decode_totals(keys, block["probed"])
        hits = hits[occurrences > 1]
    min_starts = np.maximum(hits - (window - _anchor_length(window)), 0)
    starts = np.flatnonzero(
        _interval_mask(min_starts, hits + 1, len(words.codes))
        & words.starts_window(window)
    )
    # Fingerprint only the words in candidate windows. Each window stays contiguous when the rest are dropped.
    in_window = _interval_mask(starts, starts + window, len(words.codes))
    compacted_starts = np.searchsorted(np.flatnonzero(in_window), starts)
    fingerprints = np.stack(
        [
            window_hashes(half, window)[compacted_starts]
            for half in words.wide_hashes(in_window)
        ]
    )
    return starts, (fingerprints, np.ones((1, len(starts)), bool))


def _remove_duplicate_windows(block: Block, window: int) -> dict:
    words = block.words
    starts, (fingerprints, _) = _build_candidate_windows(block, window)
    if len(starts):
        starts = starts[decode_totals(fingerprints, block["extended"])[0] > 1]
    is_duplicate = _interval_mask(starts, starts + window, len(words.codes))
    n_removed = reduce_runs(np.add, is_duplicate.astype(np.int64), words.lengths)
    remaining_words = pa.ListArray.from_arrays(
        lengths_to_offsets(words.lengths - n_removed),
        words.vocabulary.take(words.codes[~is_duplicate]),
    )
    return {
        "doc_id": block["doc_id"],
        "n_words": words.lengths,
        "n_removed": n_removed,
        "repeats": _mask_to_spans(is_duplicate, words),
        "text": pc.binary_join(remaining_words, " "),
    }


def _interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` covering the half-open intervals. `starts` and `ends` must be ascending."""
    boundaries = np.maximum.accumulate(np.column_stack([starts, ends]).ravel())
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )


def _mask_to_spans(mask: np.ndarray, words: TokenizedTexts) -> pa.ListArray:
    """Convert a per-word mask to a list of maximal spans for each text."""
    positions = words.positions()
    continues_span = mask & np.roll(mask, 1) & (positions > 0)
    is_start = mask & ~continues_span
    is_end = mask & ~np.roll(continues_span, -1)
    spans = pa.StructArray.from_arrays(
        [positions[is_start], positions[is_end] + 1], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(
            reduce_runs(np.add, is_start.astype(np.int64), words.lengths)
        ),
        spans,
    )
