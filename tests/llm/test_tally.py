"""Test that key counts aggregated across blocks match a local count, with and without an intermediate shuffle stage."""

from collections import Counter

import numpy as np
import pytest

from stallbook.llm.blocks import WordBlocks, pack_matrix, unpack_matrix
from stallbook.llm.tally import aggregate_key_counts, decode_totals
from tests.llm.support import documents, random_text, split_words


@pytest.mark.parametrize("fan_out", [3, 512])
def test_returns_totals_for_inserted_keys_and_zeros_for_lookup_only_keys(
    spark, fan_out
):
    texts = [None, *(f"hot {random_text(n, 30, 300)}" for n in range(25))]

    def extract_keys_and_flags(block):
        is_even = block.words.positions() % 2 == 0
        return block.words.hashes()[None], np.stack([is_even, np.ones_like(is_even)])

    def decode_word_counts(block):
        words = block.words
        insert_counts, total_counts = (
            decode_totals(extract_keys_and_flags(block)[0], block["reply"])
            if len(words.codes)
            else ([], [])
        )
        return {
            "word": words.vocabulary.take(words.codes),
            "entered": insert_counts,
            "seen": total_counts,
        }

    blocks = WordBlocks.of(documents(spark, texts).select("text"), block_bytes=1)
    block_totals = aggregate_key_counts(blocks, extract_keys_and_flags, fan_out)
    actual = (
        blocks.join(block_totals)
        .map(decode_word_counts, "word string, entered long, seen long")
        .collect()
    )

    insert_counts = Counter(word for text in texts for word in split_words(text)[::2])
    total_counts = Counter(word for text in texts for word in split_words(text))
    assert blocks.count == len(texts)
    assert sorted(actual) == sorted(
        (word, insert_counts[word], total_counts[word] * (word in insert_counts))
        for word in total_counts.elements()
    )
    assert sum(row.entries for row in block_totals.collect()) == len(insert_counts)


def test_composite_keys_with_same_prefix_are_counted_separately(spark):
    keys = np.array([[7, 7, 3, 7, 7], [2, 1, 2, 2, 9]], np.uint64)
    blocks = WordBlocks.of(documents(spark, ["word"]).select("text"))
    block_totals = aggregate_key_counts(blocks, lambda _: (keys, np.ones((1, 5), bool)))
    actual = blocks.join(block_totals).map(
        lambda block: {"seen": decode_totals(keys, block["reply"])[0]}, "seen long"
    )
    assert [row.seen for row in actual.collect()] == [2, 1, 1, 2, 1]


@pytest.mark.parametrize(
    "rows", [[[]], [[0, 255]], [[1, 70_000], [3, 4]], [[2**64 - 1, 0]]]
)
def test_packing_is_lossless(rows):
    assert unpack_matrix(pack_matrix(np.array(rows, np.uint64))).tolist() == rows
