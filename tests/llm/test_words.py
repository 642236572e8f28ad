"""Tests that word and window hashes are equal if and only if the underlying words are equal."""

import numpy as np
import pyarrow as pa
import pytest

from stallbook.llm.words import TokenizedTexts, window_hashes
from tests.llm.support import EDGE_CASE_TEXTS, random_text, split_words

TEXTS = [*EDGE_CASE_TEXTS[1:], random_text(1, 20_000, vocabulary=3), random_text(2, 35)]
EXPECTED_WORDS = [word for text in TEXTS for word in split_words(text)]


def assert_one_to_one(hashes, values):
    assert len(hashes) == len(values)
    assert len(set(zip(hashes, values))) == len(set(hashes)) == len(set(values))


@pytest.mark.parametrize("width", [1, 2, 7, 35, 30_000])
def test_window_hashes_and_start_positions_on_long_input(width):
    tokenized = TokenizedTexts.of(pa.array(TEXTS))
    windows = [
        tuple(EXPECTED_WORDS[i : i + width])
        for i in range(len(EXPECTED_WORDS) - width + 1)
    ]
    assert_one_to_one(window_hashes(tokenized.hashes(), width).tolist(), windows)
    lengths = [len(split_words(text)) for text in TEXTS]
    assert tokenized.starts_window(width).tolist() == [
        i + width <= length for length in lengths for i in range(length)
    ]


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_wide_hashes_map_one_to_one_to_selected_words(share):
    mask = np.random.default_rng(0).random(len(EXPECTED_WORDS)) < share
    for hash_half in TokenizedTexts.of(pa.array(TEXTS)).wide_hashes(mask):
        assert_one_to_one(
            hash_half.tolist(),
            [word for word, is_selected in zip(EXPECTED_WORDS, mask) if is_selected],
        )
