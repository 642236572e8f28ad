"""Helpers for building small test corpora. All texts and vectors are synthetic."""

import random
import re
import string

from stallbook.runtime import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "row",
    "size",
    "score",
    "block",
    "bucket",
    "group",
    "count",
    "spans",
    "rank",
    "words",
    "kept",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "naïve 😀 日本語\u00a0x\u2003y\x1cz\x85",
    " a  b ",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def random_text(seed, length, vocabulary=5000):
    """Generate text of alphabetic words sampled uniformly from the vocabulary."""
    rng = random.Random(seed)
    return " ".join(
        "".join("bdfgklnaeu"[int(d)] for d in str(rng.randrange(vocabulary)))
        for _ in range(length)
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for edit in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


def documents(spark, texts, ids=None, sources=None, partitions=3):
    """Build a repartitioned documents DataFrame, with extra columns that conflict with internal column names."""
    rows = zip(ids or range(len(texts)), texts, sources or ["web"] * len(texts))
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)
    ).repartition(partitions)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_by_id(df, column="doc_id"):
    rows = df.collect()
    rows_by_id = {row[column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def components_of(ids, edges):
    """Map each id to the smallest id in its connected component."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in ids}
