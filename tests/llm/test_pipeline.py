"""Test that every pipeline stage is reflected in the final output. The documents and addresses are synthetic."""

import hashlib
import os
from collections import Counter

import pytest

import corpus_pipeline
from stallbook.runtime import create_local_dataframe
from tests.llm.support import documents, apply_random_edits, random_text

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def write_inputs(spark, input_dir, texts, ids, sources, labels):
    docs = documents(spark, texts, ids, sources).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(f"{input_dir}/documents.parquet")
    create_local_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


def test_applies_all_stages(spark, tmp_path):
    common_texts = [
        f"{random_text(n, 60)} {'' if n % 4 else 'idiot'}" for n in range(120)
    ]
    original = random_text(500, 100)
    rare_texts = [
        original,
        apply_random_edits(original, 1, 1),
        "write to a@b.example",
        f"{random_text(501, 50)} idiot",
        None,
        "",
        original,
    ]
    ids = [*range(126), 120]
    labels = [(n, int(n % 4 == 0)) for n in range(120)]
    input_dir = write_inputs(
        spark,
        tmp_path,
        common_texts + rare_texts,
        ids,
        [None] * 120 + ["rare"] * 7,
        labels,
    )

    rows = corpus_pipeline.run(spark, input_dir).collect()
    copies = Counter(row.doc_id for row in rows)
    assert {doc_id: copies[doc_id] for doc_id in range(120, 126)} == {
        120: 3,
        121: 0,
        122: 3,
        123: 0,
        124: 3,
        125: 3,
    }
    assert 80 < sum(copies[doc_id] for doc_id in range(120)) < 90
    assert not any(copies[doc_id] for doc_id in range(0, 120, 4))
    expected = dict(zip(ids, common_texts + rare_texts)) | {
        122: "write to [EMAIL]",
        124: "",
    }
    for row in rows:
        assert (
            row.decoded_sha256
            == hashlib.sha256(expected[row.doc_id].encode()).hexdigest()
        )
        assert row.n_tokens == len(row.ids)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_inputs(spark, tmp_path, [], [], [], [])
        ).collect()
        == []
    )
