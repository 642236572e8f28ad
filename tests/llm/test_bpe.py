"""Test that byte-level BPE encoding matches tiktoken and that decoding restores the text."""

import base64
import hashlib
import os
import random
import string
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from stallbook.llm import bpe, queries
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, random_text

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


@pytest.fixture(scope="module")
def codec():
    return queries.load_codec()


@pytest.fixture(scope="module")
def expected_ids():
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE), "rb"
    ) as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_edge_cases_and_long_words_match_tiktoken_and_round_trip(
    spark, codec, expected_ids
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "it's  we'll\n\n don't 'S <|endoftext|> 12,345.6 \u00a0 é  \u3000 a\x00b",
        *(
            "".join(rng.choices(" \n\u00a0\u2003\x1f'ts1é😀.", k=60))
            for _ in range(150)
        ),
        *("a" * length for length in (*range(1, 12), 200_001)),
        " " * 5001 + "x",
        "".join(rng.choices("aab", k=5000)),
        "".join(rng.choices("etaoinshré", k=3000)),
        "".join(rng.choice("-=.") * rng.randrange(1, 40) for _ in range(200)),
        random_text(2, 30_000),
    ]
    encoded = codec.encode(documents(spark, texts), block_bytes=20_000, sample=40)
    actual = collect_by_id(encoded.withColumn("decoded", codec.decode(F.col("ids"))))
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].ids == expected_ids(text), repr(text[:80])
        assert actual[doc_id].decoded == (text or "").encode()


def test_long_words_with_many_distinct_pairs_match_tiktoken(spark, codec, expected_ids):
    rng = random.Random(2)
    long_tokens = (
        "telecommunications",
        "responsibilities",
        "internationalization",
        "конечно",
        "那么",
        "a",
        "aaa",
    )
    texts = [
        "".join(rng.choices(string.ascii_lowercase, k=30_000)),
        "".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(5_000)),
        *("".join(rng.choices(long_tokens, k=400)) for _ in range(8)),
        *(
            "".join(
                rng.choice(("a", "o", "m", "ha")) * rng.randrange(1, 150)
                for _ in range(40)
            )
            for _ in range(8)
        ),
        "\x01" * 3_000,
    ]
    actual = collect_by_id(codec.encode(documents(spark, texts)))
    assert [actual[doc_id].ids for doc_id in range(len(texts))] == list(
        map(expected_ids, texts)
    )


def test_preserves_duplicate_rows_and_null_ids_without_shuffle(
    spark, codec, expected_ids
):
    docs = spark.sql(
        "VALUES (1L, 'same'), (1L, 'same'), (NULL, 'other') AS docs(doc_id, text)"
    )
    encoded = codec.encode(docs)
    assert encoded.collect() == [
        (1, expected_ids("same")),
        (1, expected_ids("same")),
        (None, expected_ids("other")),
    ]
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert len(plan) < 100_000


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_table_and_empty_texts(spark, codec, texts):
    assert [row.ids for row in codec.encode(documents(spark, texts)).collect()] == [
        []
    ] * len(texts)


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256"):
        bpe.BytePairCodec({b"a": 0})


def test_sample_corpus_digests_match_tiktoken(spark, corpus_dir, corpus, expected_ids):
    actual = collect_by_id(queries.byte_bpe_round_trip(spark, corpus_dir))
    assert actual.keys() == corpus.keys()
    for doc_id, text in corpus.items():
        ids = expected_ids(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        assert actual[doc_id] == (doc_id, len(ids), *digests)
