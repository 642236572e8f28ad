"""Near-duplicate document detection using MinHash and locality-sensitive hashing (LSH).

1. Compute a signature for each document: the minimum shingle hash under each of many universal hash functions.
2. Select one representative per distinct shingle set. Representatives that match on a band share an LSH bucket.
3. Within each tile of a bucket, filter pairs by signature similarity. Compute full shingle sets only for the remaining
   candidates and verify their Jaccard similarity. Each tile emits a spanning forest rather than all matching pairs.
4. Merge the forests into connected components with the large-star/small-star algorithm.

A bucket too large for one tile is first searched within each chunk. Each band assigns chunks differently, which
connects a large cluster of near-duplicates at linear cost. A second pass compares the bucket members that are still
in different components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.components import connected_components, with_component
from stallbook.llm.staging import stage_for_join, stage
from stallbook.llm.tiles import (
    TILE_KEY,
    tile_pair_mask,
    assign_cross_group_tiles,
    assign_single_chunk_tiles,
)
from stallbook.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    iter_text_batches,
    window_hashes,
)

_BATCH_BYTES = 2 << 20
_SHINGLE_BATCH_SIZE = 512

# How far signature similarity may fall below the threshold for a pair to remain a candidate, in standard deviations.
_SIGNATURE_TOLERANCE = 4.5


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings.

    Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%.
    The default banding misses about one pair in 100,000 at a similarity of exactly 80%, and far fewer above it. Each
    bucket chunk holds about `chunk_rows` documents or `chunk_shingles` shingles; chunk size does not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    seed: int = 0
    chunk_rows: int = 128
    chunk_shingles: int = 1_000_000


def find_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Reads `doc_id` and `text` and ignores other columns. Returns one row per input row with `doc_id`, `n_shingles`,
    `component_id` (the smallest id in the component) and `kept`.

    Words are compared after ASCII lowercasing, and shingles by their 64-bit hashes. A text shorter than the shingle
    width forms a single shingle. A null or blank text has no shingles and matches nothing. Rows with the same id
    share a component. A row with a null id matches nothing, has no component, and is kept.
    """
    texts = docs.selectExpr("bigint(doc_id) AS id", "coalesce(text, '') AS text")
    signatures = stage(_compute_signatures(texts, config))
    valid_docs = signatures.filter("id IS NOT NULL AND n_shingles > 0")
    duplicate_digests = stage_for_join(
        valid_docs.groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    duplicates = valid_docs.join(duplicate_digests, "digest")
    representatives = valid_docs.join(duplicate_digests, "digest", "anti").unionByName(
        duplicates.filter("id = first").select(*valid_docs.columns).distinct()
    )
    members = stage(_assign_lsh_buckets(representatives, config))

    # Compare each pair in its first shared band. Split buckets also use the second shared band to connect their chunks.
    tiles = assign_single_chunk_tiles(
        members.selectExpr("*", "id AS group", "if(chunks > 1, 2, 1) AS chances")
    )
    edges = _verify_candidate_pairs(tiles, representatives, texts, config)
    components = connected_components(edges.union(duplicates.selectExpr("id", "first")))

    split_bucket_members = members.filter("chunks > 1").withColumn("chances", F.lit(1))
    if not split_bucket_members.isEmpty():
        tiles = assign_cross_group_tiles(
            with_component(split_bucket_members, components, "id", "group")
        )
        components = connected_components(
            _verify_candidate_pairs(tiles, representatives, texts, config).union(
                components
            )
        )

    labelled = with_component(signatures, components, "id", "component_id")
    return labelled.selectExpr(
        "id AS doc_id", "n_shingles", "component_id", "id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, with all columns. For duplicate ids, keep the longest text."""
    decisions = (
        find_near_duplicates(docs, config)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = stage_for_join(decisions.filter("NOT kept OR count > 1"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    longest_row = F.max_by("row", F.struct(F.length("row.text"), "row.text")).alias(
        "row"
    )
    deduplicated = (
        rows.join(duplicate_ids.filter("kept"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(longest_row)
    )
    return (
        rows.join(duplicate_ids, "doc_id", "anti").union(deduplicated).select("row.*")
    )


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = window_hashes(hashes, width)
    for start, length in zip(
        lengths_to_offsets(words.lengths).tolist(), words.lengths.tolist()
    ):
        if length < width:
            yield window_hashes(hashes[start : start + length], length)
        else:
            sorted_shingles = np.sort(shingles[start : start + length - width + 1])
            yield sorted_shingles[
                np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
            ]


def _compute_signatures(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    # Multiply-add-shift: the high half of a * x + b is a strongly universal hash of a 32-bit x.
    n_hashes = config.bands * config.band_rows
    multipliers, increments = np.random.default_rng(config.seed).integers(
        0, 1 << 64, (2, n_hashes, 1), np.uint64
    )

    def compute_signature(shingles: np.ndarray) -> bytes:
        min_hashes = np.full(n_hashes, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            hashes = multipliers * (
                shingles[start : start + _SHINGLE_BATCH_SIZE] >> np.uint64(32)
            )
            hashes += increments
            np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
        # MinHash values are only compared for equality, so 16 bits each is enough.
        return (min_hashes >> np.uint64(32)).astype(np.uint16).tobytes()

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, _BATCH_BYTES):
            shingle_sets = list(iter_shingle_sets(batch["text"], config.shingle_words))
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "signature": [
                        compute_signature(shingles) for shingles in shingle_sets
                    ],
                }
            )

    return texts.mapInArrow(
        compute_batch_signatures,
        "id long, n_shingles long, digest binary, signature binary",
    )


def _assign_lsh_buckets(representatives: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return the members of each LSH bucket with multiple documents. The bucket id modulo `bands` is its band index.

    Near-duplicates collide in many bands, so unsplit buckets with identical members are deduplicated to the earliest
    band, the only one with pairs to compare.
    """
    band_bytes = 2 * config.band_rows
    load_expr = f"least(greatest(1 / {config.chunk_rows}, n_shingles / {config.chunk_shingles}), 1) AS load"
    band_hash = f"xxhash64(substring(signature, band * {band_bytes} + 1, {band_bytes}))"
    banded = representatives.selectExpr(
        "*", f"explode(sequence(0, {config.bands - 1})) AS band"
    ).selectExpr(
        f"{band_hash} div {2 * config.bands} * {config.bands} + band AS bucket",
        "id",
        "digest",
        load_expr,
    )
    fingerprint = F.struct(
        F.count("*").alias("rows"), F.min("id"), F.try_sum(F.hash("digest"))
    ).alias("members")
    buckets = (
        banded.groupBy("bucket")
        .agg(fingerprint, F.ceil(F.sum("load")).alias("chunks"))
        .filter("members.rows > 1")
        .groupBy("members", "chunks", F.expr("if(chunks > 1, bucket, NULL)"))
        .agg(F.expr(f"min_by(bucket, pmod(bucket, {config.bands})) AS bucket"))
    )
    return banded.drop("digest").join(
        stage_for_join(buckets.select("bucket", "chunks")), "bucket"
    )


def _verify_candidate_pairs(
    tiles: DataFrame,
    representatives: DataFrame,
    texts: DataFrame,
    config: MinHashConfig,
) -> DataFrame:
    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.take(np.unique(_find_candidate_pairs(tile, config)))

    def compute_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, _BATCH_BYTES):
            shingle_bytes = [
                shingles.tobytes()
                for shingles in iter_shingle_sets(batch["text"], config.shingle_words)
            ]
            digests = list(map(xxhash.xxh3_128_digest, shingle_bytes))
            yield pa.record_batch(
                {"id": batch["id"], "digest": digests, "shingles": shingle_bytes}
            )

    tile_signatures = tiles.select(*TILE_KEY, "chunk", "id", "group", "chances").join(
        representatives.drop("n_shingles"), "id"
    )
    candidates = stage(
        tile_signatures.groupBy(*TILE_KEY).applyInArrow(
            filter_candidates, tile_signatures.schema
        )
    )
    candidate_texts = texts.join(
        stage_for_join(candidates.select("id").distinct()), "id", "semi"
    )
    shingle_sets = candidate_texts.mapInArrow(
        compute_shingle_sets, "id long, digest binary, shingles binary"
    ).distinct()
    return (
        candidates.join(shingle_sets.hint("merge"), ["id", "digest"])
        .groupBy(*TILE_KEY)
        .applyInArrow(
            lambda tile: _build_spanning_forest(tile, config), "a long, b long"
        )
    )


def _find_candidate_pairs(tile: pa.Table, config: MinHashConfig) -> np.ndarray:
    """Return the row index pairs assigned to this band that pass the signature filter, most similar first."""
    n_hashes = config.bands * config.band_rows
    threshold = config.percent / 100
    min_matches = n_hashes * threshold - _SIGNATURE_TOLERANCE * math.sqrt(
        n_hashes * threshold * (1 - threshold)
    )
    band = tile["bucket"][0].as_py() % config.bands
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint16
    ).reshape(len(tile), n_hashes)

    pairs = np.argwhere(tile_pair_mask(tile))
    matches = signatures[pairs[:, 0]] == signatures[pairs[:, 1]]
    match_counts = matches.sum(axis=1, dtype=np.int32)
    similar = np.flatnonzero(match_counts >= min_matches)
    prior_collisions = (
        matches[similar]
        .reshape(len(similar), config.bands, config.band_rows)[:, :band]
        .all(axis=2)
        .sum(axis=1)
    )
    selected = similar[prior_collisions < tile["chances"][0].as_py()]
    return pairs[selected[np.argsort(-match_counts[selected])]]


def _build_spanning_forest(tile: pa.Table, config: MinHashConfig) -> pa.Table:
    """Return edges from each group in the tile to the smallest in its component, skipping already connected pairs."""
    shingle_sets = [
        np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in tile["shingles"]
    ]
    groups = tile["group"].to_numpy()
    roots = groups.copy()
    for left, right in _find_candidate_pairs(tile, config).tolist():
        min_root, max_root = sorted((roots[left], roots[right]))
        if min_root != max_root and _meets_jaccard_threshold(
            shingle_sets[left], shingle_sets[right], config.percent
        ):
            roots[roots == max_root] = min_root
    return pa.table({"a": groups, "b": roots}).filter(groups != roots)


def _meets_jaccard_threshold(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    intersection_size = np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
    return 100 * intersection_size >= percent * (
        len(left) + len(right) - intersection_size
    )
