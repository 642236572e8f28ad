"""Corpus preprocessing pipeline: toxicity filtering, near-deduplication, PII redaction, mixing and tokenization.

Every stage takes a SparkSession, the previous stage's output and the input directory. All but the last preserve the
input columns. Null and empty texts pass through, as do extra columns, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm import minhash, mixing, pii, queries, toxicity
from stallbook.runtime import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labels in `data_dir`. No-op if no label is toxic."""
    return toxicity.drop_toxic(
        docs, queries.train_toxicity_model(spark, data_dir), queries.TOXICITY_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle similarity), keeping each group's lowest ID."""
    return minhash.drop_near_duplicates(
        docs, minhash.MinHashConfig(shingle_words=5, percent=80)
    )


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` where the text changed. No rows are dropped."""
    return pii.redact(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to match the source weights, with at most three copies each. Copies keep the original ID."""
    return mixing.mix(
        docs, queries.assign_source_weights(docs), share=1.0, max_copies=3
    )


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `ids`, `n_tokens` and `decoded_sha256` (equal to the text's hash)."""
    codec = queries.load_codec()
    return codec.encode(docs).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "decoded_sha256": F.sha2(codec.decode(F.col("ids")), 256),
        }
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_copies),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, materializing each result in the shared scratch directory."""
    scratch_dir = scratch_path(spark, "corpus")
    docs = queries.read_table(spark, data_dir, "documents")
    for name, apply_stage in STAGES:
        result = apply_stage(spark, docs, data_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
