"""Byte-level BPE encoding and decoding, as Spark expressions over a literal rank map.

Each task pre-tokenizes a block of texts and deduplicates the words. Higher-order functions apply the ranked merges to
the bytes of each distinct word, then reassemble the documents. Deduplication is per block, so the corpus is never
shuffled. To avoid re-encoding common words in every block, the words of a bounded sample are encoded up front with the
same expression and broadcast as a cache. The cache only affects performance, not the result.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.expressions import let, let_large
from stallbook.llm.staging import stage
from stallbook.llm.words import lengths_to_offsets, iter_text_batches

# Pre-tokenization pattern used by the GPT-2 family of tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 4 << 20

# Common-word cache limits: documents to sample, maximum number of words, and maximum bytes per word.
SAMPLE_DOCUMENTS = 20_000
MAX_COMMON_WORDS = 1_000_000
MAX_COMMON_BYTES = 24

_BLOCK_SCHEMA = "known array<array<int>>, words array<array<tinyint>>, docs array<struct<doc_id: long, words: array<int>>>"
_COMMON_WORDS_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})
_LONG_WORD_BYTES = 2000

# Each part of a word is bit-packed into one long, from high to low: the rank of its merge with the next part, its
# position in the word, and its token id. The minimum value is therefore the next part to merge.
_TOKEN_BITS = 20
_NO_TOKEN = (1 << _TOKEN_BITS) - 1
_ONE_PLACE = 1 << _TOKEN_BITS
_ONE_RANK = 1 << 2 * _TOKEN_BITS

# Looks up the merge rank of two token ids or packed parts. The left argument must have its rank field cleared.
_RankLookup = Callable[[Column, Column], Column]


class BytePairCodec:
    """BPE codec for a trained vocabulary. A token's id is its rank: single bytes first, then merges in order."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 bytes")
        if sorted(ranks.values()) != list(range(len(ranks))) or len(ranks) >= _NO_TOKEN:
            raise ValueError(
                f"ranks must count from 0 without gaps, and stay below {_NO_TOKEN}"
            )
        self._ranks = dict(ranks)

    def __len__(self) -> int:
        return len(self._ranks)

    @classmethod
    def load(cls, path: str) -> BytePairCodec:
        """Load a `.tiktoken` file, which has one base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            entries = [line.split() for line in lines if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(
        self,
        docs: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        sample: int = SAMPLE_DOCUMENTS,
    ) -> DataFrame:
        """Encode each row's full `text` without special tokens, returning `doc_id` and token `ids`.

        Null or empty text yields an empty array. Ties between pairs go to the leftmost. Duplicate rows are each
        encoded, `doc_id` is passed through, and other columns are ignored. Letter and number classes follow the `regex`
        package's Unicode version, so a tokenizer with older tables may split recently added characters differently.
        """

        def assemble_docs(encoded_words: Column) -> Column:
            def gather_token_ids(doc: Column) -> Column:
                return F.flatten(
                    F.transform(doc["words"], lambda index: encoded_words[index])
                )

            return F.transform(
                "docs",
                lambda doc: F.struct(
                    doc["doc_id"].alias("doc_id"), gather_token_ids(doc).alias("ids")
                ),
            )

        texts = docs.selectExpr(
            "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
        )
        ids_per_word = self._encode_words(F.col("words"))
        sample_blocks = _build_word_blocks(
            texts.sample(min(1.0, sample / max(texts.count(), 1)), seed=0), block_bytes
        )
        short_words = sample_blocks.select(F.explode("words").alias("word")).filter(
            F.size("word") <= MAX_COMMON_BYTES
        )
        num_partitions = docs.sparkSession.sparkContext.defaultParallelism
        common_words = stage(
            short_words.distinct().limit(MAX_COMMON_WORDS).repartition(num_partitions)
        )
        word_cache = common_words.withColumn("words", F.array("word")).select(
            "word", ids_per_word[0].alias("ids")
        )
        serialized_cache = [
            row.packed
            for row in word_cache.mapInArrow(
                _compress_batches, "packed binary"
            ).collect()
        ]
        blocks = _build_word_blocks(texts, block_bytes, serialized_cache)
        return blocks.select(
            F.inline(
                let(F.flatten(F.array("known", ids_per_word)), assemble_docs)
            ).alias("doc_id", "ids")
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to bytes. A null array yields null."""
        return concat_pieces(ids, sorted(self._ranks, key=self._ranks.get))

    def _encode_words(self, words: Column) -> Column:
        # Spark map lookups are linear scans, so the rank map is a hash table of small maps. A pair hashes to a bucket
        # keyed by its left token: with more buckets than tokens, the bucket and key determine the right token.
        num_buckets = 1 << len(self._ranks).bit_length()
        multiplier = int(num_buckets * 0.618) | 1
        buckets: dict[int, dict[int, int]] = {}
        for left, right, rank in self._merges():
            buckets.setdefault((left * multiplier + right) % num_buckets, {})[
                left
            ] = rank
        rank_map = _large_literal(
            [buckets.get(bucket, {}) for bucket in range(num_buckets)],
            "array<map<string, long>>",
        )
        byte_ids = _large_literal(
            [self._ranks[bytes([byte])] for byte in range(256)], "array<long>"
        )
        max_token_bytes = max(map(len, self._ranks))

        def encode_all(ranks: Column) -> Column:
            def get_rank(left: Column, right: Column) -> Column:
                bucket = (
                    (left * multiplier + right).bitwiseAND(num_buckets - 1).cast("int")
                )
                return F.coalesce(
                    ranks[bucket][_extract_token_id(left)], F.lit(_NO_TOKEN)
                )

            def merge_tokens(ids: Column) -> Column:
                is_short = F.size(ids) <= _LONG_WORD_BYTES
                return F.when(is_short, _merge_by_pair(ids, get_rank)).otherwise(
                    _merge_by_region(ids, get_rank, max_token_bytes)
                )

            return F.transform(
                words,
                lambda word: let(
                    F.transform(word, lambda byte: byte_ids[byte.bitwiseAND(255)]),
                    merge_tokens,
                ),
            )

        return let_large(rank_map.cast("array<map<long, long>>"), words, encode_all)

    def _merges(self) -> Iterator[tuple[int, int, int]]:
        """Yield `(left, right, rank)` for each token pair that concatenates to a token ranked after both."""
        for piece, rank in self._ranks.items():
            for split_pos in range(1, len(piece)):
                left = self._ranks.get(piece[:split_pos], rank)
                right = self._ranks.get(piece[split_pos:], rank)
                if max(left, right) < rank:
                    yield left, right, rank


def concat_pieces(indexes: Column, pieces: list[bytes]) -> Column:
    """Concatenate the binary `pieces` at the given indexes."""
    # Only strings can be concatenated in linear time. Casting between binary and string preserves the bytes.
    table = _large_literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    ).cast("array<string>")
    joined = let_large(
        table,
        indexes,
        lambda entries: F.array_join(F.transform(indexes, lambda i: entries[i]), ""),
    )
    return joined.cast("binary")


def _extract_token_id(part: Column) -> Column:
    return part.bitwiseAND(_NO_TOKEN)


def _merge_by_pair(ids: Column, get_rank: _RankLookup) -> Column:
    """Merge the lowest-rank pair in each step, looking up ranks only for the two pairs the merge creates.

    Avoids `array_position` and `concat`, which are several times slower inside a lambda than the expressions used here.
    """

    def pack_rank(part: Column, next_part: Column) -> Column:
        return F.shiftleft(get_rank(part, next_part), 2 * _TOKEN_BITS).bitwiseOR(part)

    def merge_step(parts: Column, _: Column) -> Column:
        def merge_at(pos: Column) -> Column:
            merged_id = F.shiftright(parts[pos], 2 * _TOKEN_BITS)
            left_parts = F.array(
                parts[pos - 1].bitwiseAND(_ONE_RANK - 1),
                merged_id.bitwiseOR(F.shiftleft(pos, _TOKEN_BITS)),
            )
            updated_parts = F.zip_with(
                left_parts, F.array(merged_id, parts[pos + 2]), pack_rank
            )
            shifted_tail = F.transform(
                F.slice(parts, pos + 3, _LONG_WORD_BYTES),
                lambda part: part - _ONE_PLACE,
            )
            return F.flatten(
                F.array(F.slice(parts, 1, pos - 1), updated_parts, shifted_tail)
            )

        # When no merges remain, the minimum is the sentinel at position 0.
        best_pos = _extract_token_id(
            F.shiftright(F.array_min(parts), _TOKEN_BITS)
        ).cast("int")
        return let(
            best_pos, lambda pos: F.when(pos > 0, merge_at(pos)).otherwise(parts)
        )

    def unpack_token_ids(parts: Column) -> Column:
        return F.transform(
            F.slice(parts, 2, F.size(parts) - 2),
            lambda part: _extract_token_id(part).cast("int"),
        )

    sentinel = F.array(F.lit(_NO_TOKEN).cast("long"))
    indexed = F.transform(
        F.flatten(F.array(sentinel, ids, sentinel)),
        lambda token, pos: token.bitwiseOR(F.shiftleft(pos, _TOKEN_BITS)),
    )
    return F.aggregate(
        ids,
        F.zip_with(indexed, F.flatten(F.array(ids, sentinel, sentinel)), pack_rank),
        merge_step,
        unpack_token_ids,
    )


def _merge_by_region(
    ids: Column, get_rank: _RankLookup, max_token_bytes: int
) -> Column:
    """Merge the lowest-rank pair of every region in each step, so the step count doesn't grow with word length.

    Equivalent to `_merge_by_pair`: no token exceeds `max_token_bytes`, so a lower-rank pair further away can't consume
    either token of this pair, and a trained merge only creates pairs that rank after it.
    """

    def make_state(tokens: Column, done: Column) -> Column:
        return F.struct(tokens.alias("tokens"), done.alias("done"))

    def merge_best_pairs(tokens: Column, ranks: Column) -> Column:
        def apply_merges(merge_mask: Column) -> Column:
            replaced = F.transform(
                tokens,
                lambda token, i: F.when(merge_mask[i], ranks[i]).otherwise(token),
            )
            compacted = F.filter(
                replaced, lambda _, i: ~F.get(merge_mask, i - 1).eqNullSafe(True)
            )
            return make_state(compacted, ~F.array_max(merge_mask))

        return let(
            let(
                _mark_best_pairs(ranks, max_token_bytes),
                lambda is_best: _drop_overlapping_pairs(is_best, ranks),
            ),
            apply_merges,
        )

    def merge_step(acc: Column, _: Column) -> Column:
        tokens = acc["tokens"]
        pair_ranks = F.zip_with(tokens, F.slice(tokens, 2, F.size(tokens)), get_rank)
        return F.when(acc["done"], acc).otherwise(
            let(pair_ranks, lambda ranks: merge_best_pairs(tokens, ranks))
        )

    # `aggregate` can't exit early and copies its state even on no-op steps, so run steps in batches of doubling size.
    def run_step_batch(acc: Column, exponent: Column) -> Column:
        steps = F.sequence(F.lit(1), F.pow(2, exponent).cast("int"))
        return F.when(acc["done"], acc).otherwise(F.aggregate(steps, acc, merge_step))

    exponents = F.sequence(F.lit(0), F.log2(F.size(ids)).cast("int"))
    return F.aggregate(
        exponents,
        make_state(ids, F.lit(False)),
        run_step_batch,
        lambda acc: acc["tokens"].cast("array<int>"),
    )


def _mark_best_pairs(ranks: Column, region_size: int) -> Column:
    """Flag mergeable pairs with the lowest rank across their region of `region_size` pairs and both adjacent ones."""

    def get_local_min_rank(start: Column) -> Column:
        window = F.slice(
            ranks, F.greatest(start - region_size, F.lit(1)), 3 * region_size
        )
        return F.least(F.array_min(window), F.lit(_NO_TOKEN - 1))

    region_minima = F.transform(
        F.sequence(F.lit(1), F.size(ranks), F.lit(region_size)), get_local_min_rank
    )
    return let(
        region_minima,
        lambda minima: F.transform(
            ranks, lambda rank, i: rank == minima[(i / region_size).cast("int")]
        ),
    )


def _drop_overlapping_pairs(is_best: Column, ranks: Column) -> Column:
    """Return a mask of the pairs to merge in this step, resolving overlaps in repeated-token runs leftmost first.

    Selects alternating pairs in the first run and only the first pair of each later run; the rest merge in later steps.
    """

    def build_merge_mask(run_starts: Column) -> Column:
        def mark_alternating(first: Column, last: Column) -> Column:
            return F.transform(
                run_starts,
                lambda is_start, i: F.when(
                    i.between(first, last), (i - first) % 2 == 0
                ).otherwise(is_start),
            )

        def find_run_end(first: Column) -> Column:
            return (
                first
                + F.array_position(F.slice(is_best, first + 1, F.size(is_best)), False)
                - 2
            )

        start = F.greatest(F.array_position(run_starts, True).cast("int") - 1, F.lit(0))
        return let(
            start,
            lambda first: let(
                find_run_end(first), lambda last: mark_alternating(first, last)
            ),
        )

    return let(
        F.transform(
            is_best, lambda best, i: best & ~F.get(ranks, i - 1).eqNullSafe(ranks[i])
        ),
        build_merge_mask,
    )


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch of words and token ids to a compressed Arrow IPC blob, deserialized only on executors."""
    for batch in batches:
        words = _split_at_offsets(
            batch["word"].values.to_numpy(), batch["word"].offsets.to_numpy()
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink,
            _COMMON_WORDS_SCHEMA,
            options=pa.ipc.IpcWriteOptions(compression="zstd"),
        ) as writer:
            writer.write(
                pa.record_batch([words, batch["ids"]], schema=_COMMON_WORDS_SCHEMA)
            )
        yield pa.record_batch({"packed": [sink.getvalue().to_pybytes()]})


def _build_word_blocks(
    texts: DataFrame, block_bytes: int, serialized_cache: Sequence[bytes] = ()
) -> DataFrame:
    """Build one row per block: ids of cached words, bytes of uncached words, and documents as indexes into both."""
    broadcast_cache = texts.sparkSession.sparkContext.broadcast(serialized_cache)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = pa.Table.from_batches(
            [
                batch
                for blob in broadcast_cache.value
                for batch in pa.ipc.open_stream(blob)
            ],
            _COMMON_WORDS_SCHEMA,
        )
        cached_words, cached_ids = (column.combine_chunks() for column in cache.columns)
        for batch in iter_text_batches(batches, block_bytes):
            words, doc_word_indexes = _pretokenize(batch["text"])
            matches = pc.index_in(cached_words, words)
            hit_positions = matches.drop_null().to_numpy()
            is_uncached = np.bincount(hit_positions, minlength=len(words)) == 0
            uncached_words = words.filter(is_uncached).to_numpy(zero_copy_only=False)
            uncached_bytes = np.frombuffer(b"".join(uncached_words), np.int8)
            indexes = pa.ListArray.from_arrays(
                doc_word_indexes.offsets,
                _stable_partition_positions(is_uncached)[doc_word_indexes.values],
            )
            columns = {
                "known": cached_ids.filter(matches.is_valid()).take(
                    np.argsort(hit_positions)
                ),
                "words": pa.ListArray.from_arrays(
                    lengths_to_offsets(list(map(len, uncached_words))), uncached_bytes
                ),
                "docs": pa.StructArray.from_arrays(
                    [batch["doc_id"], indexes], ["doc_id", "words"]
                ),
            }
            block_row = [
                pa.ListArray.from_arrays([0, len(items)], items)
                for items in columns.values()
            ]
            yield pa.record_batch(block_row, list(columns))

    return texts.mapInArrow(build_blocks, _BLOCK_SCHEMA)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct `SPLIT_PATTERN` matches, and each text as a list of indexes into them."""
    chunks, chunk_offsets = _split_into_chunks(texts)
    encoded_chunks = chunks.dictionary_encode()
    is_word = pc.utf8_is_alpha(
        pc.replace_substring_regex(
            encoded_chunks.dictionary, "^ ", "", max_replacements=1
        )
    )
    find_words = regex.compile(SPLIT_PATTERN).findall
    regex_splits = [
        find_words(chunk)
        for chunk in encoded_chunks.dictionary.filter(pc.invert(is_word)).to_pylist()
    ]
    whole_words = encoded_chunks.dictionary.filter(is_word)
    singletons = pa.ListArray.from_arrays(np.arange(len(whole_words) + 1), whole_words)
    word_lists = pa.concat_arrays([pa.array(regex_splits, singletons.type), singletons])
    list_indexes = _stable_partition_positions(is_word.to_numpy(zero_copy_only=False))[
        encoded_chunks.indices
    ]

    encoded_words = word_lists.flatten().dictionary_encode()
    chunk_word_indexes = pa.ListArray.from_arrays(
        word_lists.offsets, encoded_words.indices
    ).take(list_indexes)
    text_word_indexes = pa.ListArray.from_arrays(
        chunk_word_indexes.offsets.take(chunk_offsets), chunk_word_indexes.values
    )
    return encoded_words.dictionary.view(pa.binary()), text_word_indexes


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed word boundaries, so most chunks are a single word and can skip the slow regex.

    Splits before a space adjacent to a visible ASCII character, and between an ASCII letter and a following ASCII
    non-letter. Also returns the offset of each text's first chunk.
    """
    text_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    text_offsets = lengths_to_offsets(list(map(len, text_bytes)))
    data = np.frombuffer(b"".join(text_bytes), np.uint8)
    is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.append((data == 0x20) & (is_visible[:-2] | is_visible[2:]), True)
    is_boundary[1 : len(data)] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _split_at_offsets(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, text_offsets
    )


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _stable_partition_positions(mask: np.ndarray) -> np.ndarray:
    """Return each element's index after a stable partition that moves elements where `mask` is true to the end."""
    return (
        np.where(
            mask, np.count_nonzero(~mask) + np.cumsum(mask), np.cumsum(~mask)
        ).astype(np.int32)
        - 1
    )


def _large_literal(values: list, data_type: str) -> Column:
    """Build a large literal from a single JSON string, which Catalyst constant-folds."""
    return F.from_json(F.lit(json.dumps(values, separators=(",", ":"))), data_type)
