"""Test substring deduplication against a brute-force count of every sliding window."""

import hashlib
from collections import Counter

import pytest

from stallbook.llm import queries
from stallbook.llm.substrings import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    split_words,
)
from tests.support import collect_values


def removed_positions(texts, window):
    tokenized = [split_words(text) for text in texts]
    doc_ngrams = [
        [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    return [
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        for ngrams in doc_ngrams
    ]


def remove_words_at(text, positions):
    return " ".join(
        word for pos, word in enumerate(split_words(text)) if pos not in positions
    )


@pytest.mark.parametrize("window", [1, 8, 35])
def test_removes_only_duplicate_windows_at_every_offset(spark, window):
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * window,
        "y " * (window + 1),
        random_text(0, 40_000),
        *(random_text(n, 200, 2) for n in range(9)),
    ]
    for offset in range(window + 1):
        full_window = random_text(100 + offset, window)
        too_short = random_text(200 + offset, window - 1)
        texts.append(
            f"{random_text(300 + offset, offset)} {full_window} a{offset} {too_short}"
        )
        texts.append(
            f"{too_short}\nb{offset} {full_window} {random_text(400 + offset, offset % 3)}"
        )
    actual = collect_by_id(
        remove_duplicate_substrings(documents(spark, texts), window, block_bytes=3000)
    )
    for doc_id, (text, removed) in enumerate(
        zip(texts, removed_positions(texts, window))
    ):
        row = actual[doc_id]
        assert (row.n_words, row.n_removed, row.text) == (
            len(split_words(text)),
            len(removed),
            remove_words_at(text, removed),
        )
        assert [
            pos for start, end in row.repeats for pos in range(start, end)
        ] == sorted(removed)
        assert all(
            left.end < right.start for left, right in zip(row.repeats, row.repeats[1:])
        )


def test_duplicate_rows_are_emptied_and_windows_do_not_span_documents(spark):
    docs = documents(
        spark,
        ["a b c", "a b c", "d e", "f", "d e f", "A b c"],
        [1, 1, 2, 3, 4, None],
        partitions=1,
    )
    expected = [(None, "A b c"), (1, ""), (1, ""), (2, "d e"), (3, "f"), (4, "d e f")]
    assert (
        collect_values(remove_duplicate_substrings(docs, 3), "doc_id", "text")
        == expected
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_table_and_empty_texts(spark, texts):
    assert collect_values(
        remove_duplicate_substrings(documents(spark, texts)), "n_words", "text"
    ) == [(0, "")] * len(texts)


def test_sample_corpus_matches_brute_force(spark, corpus_dir, corpus):
    actual = collect_by_id(queries.repeated_passages(spark, corpus_dir))
    for (doc_id, text), removed in zip(
        corpus.items(), removed_positions(corpus.values(), 35)
    ):
        digest = hashlib.sha256(remove_words_at(text, removed).encode()).hexdigest()
        assert actual[doc_id] == (doc_id, len(split_words(text)), len(removed), digest)
