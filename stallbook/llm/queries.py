"""Corpus queries over the tables in an input directory, using the production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm import (
    bpe,
    embedding_dedup,
    language_model,
    minhash,
    mixing,
    neighbours,
    pii,
    substrings,
    toxicity,
)
from stallbook.llm.url_filter import ALLOW, BLOCK, classify_urls

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)

# DuckDB equivalent of `url_verdicts`, implemented as a full scan of the rules.
URL_VERDICTS_SQL = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP address, card and phone counts, a hash of those spans, and all PII spans."""
    pii_df = pii.find_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    return pii_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.SEED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.SEED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the labels of the 25% holdout set."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded bytes."""
    codec = load_codec(tokenizer_dir)
    token_id_bytes = [token_id.to_bytes(4, "little") for token_id in range(len(codec))]
    return codec.encode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.concat_pieces(F.col("ids"), token_id_bytes), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def inner_product_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other embeddings by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), k=20
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's probability with an interpolated trigram model trained on 6/7 of the corpus."""
    return language_model.score_texts(
        read_table(spark, data_dir, "documents"), training=~_is_held_out(7), order=3
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix, using at most three copies."""
    docs = read_table(spark, data_dir, "documents")
    mix_plan = mixing.plan_mix(
        docs, assign_source_weights(docs), share=1.0, max_copies=3
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in duplicated 35-word windows, and hash the remaining text."""
    deduplicated = substrings.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label edges at a cosine threshold of 0.93, and its connected component."""
    config = embedding_dedup.SpillForestConfig(cosine=0.93)
    return embedding_dedup.find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), config
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL host and path, the matching rule, and the allow/block verdict."""
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using four-word shingles and an 80% similarity threshold."""
    return minhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), minhash.MinHashConfig(shingle_words=4)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, excluding the 25% held out for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(4))
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def load_codec(tokenizer_dir: str | None = None) -> bpe.BytePairCodec:
    """Load the multilingual vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.BytePairCodec.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign `SOURCE_WEIGHTS` round-robin to the distinct sources, ordered by name with nulls last."""
    return mixing.assign_weights_round_robin(docs, SOURCE_WEIGHTS)


def _is_held_out(num_folds: int) -> Column:
    """Return whether `doc_id` hashes to the holdout fold. A document with a null id is never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)
