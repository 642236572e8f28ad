"""Words of many texts at once, as NumPy arrays. These helpers run inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# What a row counts towards a batch besides its text, so that empty texts fill a batch too.
_ROW_BYTES = 64
# Splitting takes several times the room of its text, so it is done a little at a time.
_SPLIT_BYTES = 1 << 20
# So many windows are hashed together that all passes over them stay in the processor's cache.
_WINDOW_BATCH_SIZE = 8192


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `batch_bytes` of non-null `text`. No row is ever split."""
    yield from _rebatch(batches, batch_bytes)
    # A worker outlives its task, and Arrow would hold on to the memory while other stages need it.
    pa.default_memory_pool().release_unused()


def _rebatch(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    held, room = [], batch_bytes
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, dtype=np.int64
        )
        start = taken = 0
        while start < len(ends):
            stop = min(int(np.searchsorted(ends, taken + room)) + 1, len(ends))
            held.append(batch.slice(start, stop - start))
            room -= ends[stop - 1] - taken
            start, taken = stop, ends[stop - 1]
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], batch_bytes
    if held:
        yield pa.concat_batches(held)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of consecutive texts: `lengths` counts each text's, and `codes` index into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split non-null texts at ASCII white space."""
        pieces = [texts.slice(0, 0)]
        lengths = [np.zeros(0, np.int64)]
        for batch in _rebatch([pa.record_batch({"text": texts})], _SPLIT_BYTES):
            lists = pc.ascii_split_whitespace(batch["text"])
            is_word = pc.binary_length(lists.values).to_numpy() > 0
            pieces.append(lists.values.filter(is_word))
            lengths.append(np.diff(lengths_to_offsets(is_word)[lists.offsets]))
        coded = pa.chunked_array(pieces).dictionary_encode().combine_chunks()
        return cls(coded.dictionary, coded.indices.to_numpy(), np.concatenate(lengths))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, in order."""
        distinct = _as_bytes(self.vocabulary)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[self.codes]

    def wide_hashes(self, chosen: np.ndarray) -> np.ndarray:
        """A 128-bit hash of every word in the mask `chosen`, in order, as two rows of halves."""
        codes = self.codes[chosen]
        used = np.flatnonzero(np.bincount(codes))
        digests = b"".join(
            map(xxhash.xxh3_128_digest, _as_bytes(self.vocabulary.take(used)))
        )
        halves = np.zeros((2, len(self.vocabulary)), np.uint64)
        halves[:, used] = np.frombuffer(digests, np.uint64).reshape(len(used), 2).T
        return halves.take(codes, axis=1)

    def positions(self) -> np.ndarray:
        """How many words precede each word in its text."""
        return np.arange(len(self.codes)) - np.repeat(
            lengths_to_offsets(self.lengths)[:-1], self.lengths
        )

    def starts_window(self, width: int) -> np.ndarray:
        """Whether each word is the first of `width` consecutive words of one text."""
        too_late = np.minimum(self.lengths, width - 1)
        runs = np.column_stack([self.lengths - too_late, too_late]).ravel()
        return np.repeat(np.tile([True, False], len(self.lengths)), runs)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of `width` consecutive hashes, built by doubling the run's length."""
    pieces = [hashes[:0]]
    for start in range(0, len(hashes), _WINDOW_BATCH_SIZE):
        piece = hashes[start : start + _WINDOW_BATCH_SIZE + width - 1]
        span = 1
        while span < width:
            step = min(span, width - span)
            piece = _mix_bits(_mix_bits(piece[:-step]) + piece[step:])
            span += step
        pieces.append(piece)
    return np.concatenate(pieces)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def reduce_runs(
    operation: np.ufunc, values: np.ndarray, lengths: np.ndarray, empty: float = 0
) -> np.ndarray:
    """Reduce each of the consecutive runs of `values`; a run of no values gives `empty`."""
    result = np.full(len(lengths), empty, values.dtype)
    filled = lengths > 0
    result[filled] = operation.reduceat(
        values, lengths_to_offsets(lengths)[:-1][filled]
    )
    return result


def _as_bytes(words: pa.Array) -> np.ndarray:
    return words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed
