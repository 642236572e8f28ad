"""Document scoring using an n-gram language model with deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform distribution with the maximum-likelihood estimates of every order. The
weights are bucketed by the longest context seen in training and the log2 of its count. To fit them, a tuning split of
the training documents is subtracted from the counts, and expectation-maximisation (EM) finds the weights that maximise
the likelihood of that split. Scoring then uses the counts from all training documents.

N-grams are not pruned. The counts stay sharded, keyed by 64-bit hashes; only the weights are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.blocks import BLOCK_BYTES, Block, WordBlocks
from stallbook.llm.staging import stage
from stallbook.llm.tally import KeyCounts, aggregate_key_counts, decode_totals
from stallbook.llm.words import lengths_to_offsets, reduce_runs, window_hashes

_START, _END = 1, 2
_COUNT_LEVELS = 64

# Tuning tokens are grouped into cells by quantizing log2 estimates in steps of 0.5. Keeping only a count and mean
# estimates per cell bounds each bucket's table for any corpus size. A cell key packs 7 bits per order above its bucket.
_STEPS_PER_OCTAVE = 2
_STEP_BITS, _BUCKET_BITS = 7, 9
_ZERO_STEP = (1 << _STEP_BITS) - 1
MAX_ORDER = 5

_EM_ROUNDS, _EM_TOLERANCE = 500, 1e-7

_RESULT_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    tuning: Column | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train an n-gram model on the documents where `training` is true, then score every document.

    Reads `doc_id` and `text`. Tokens are the words with A-Z lower-cased, followed by an end token. `tuning` selects the
    training documents used to fit the weights: by default 10%, chosen by text hash so duplicates land in the same
    split. Null predicates count as false, and other columns are ignored unless a predicate references them.

    Returns one row per input row: `doc_id`, `held_out` (not trained on), `n_tokens`, `n_known` (seen in training),
    `train_tokens`, `base_score` (add-one unigram log10 probability), `score` (under the full model) and `perplexity`.

    Null or empty text yields only the end token. Duplicate rows are each counted, and ids are passed through. With no
    training documents, the unknown token has probability 1 and all scores are 0.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 1 and {MAX_ORDER}")
    tuning = F.pmod(F.xxhash64("text"), F.lit(10)) == 0 if tuning is None else tuning
    role_flags = training.eqNullSafe(True).alias("training"), (
        training & tuning
    ).eqNullSafe(True).alias("tuning")
    blocks = WordBlocks.of(
        docs.select(F.col("doc_id").cast("long"), "text", *role_flags),
        block_bytes,
        lower=True,
    )

    blocks_with_counts = blocks
    counts_by_order = [
        aggregate_key_counts(blocks, partial(_extract_ngram_counts, n=n))
        for n in range(1, order + 1)
    ]
    for n, ngram_counts in enumerate(counts_by_order, 1):
        blocks_with_counts = blocks_with_counts.join(
            ngram_counts.selectExpr("block", f"reply AS counts_{n}")
        )
    (num_distinct_unigrams,) = (
        counts_by_order[0].agg(F.zeroifnull(F.sum("entries"))).first()
    )
    token_counts = blocks.map(_count_tokens, "training long, tuning long")
    num_train_tokens, num_tuning_tokens = token_counts.agg(
        *(F.zeroifnull(F.sum(role)) for role in token_counts.columns)
    ).first()

    # Exclude the start marker, which is counted as a context but is not a token.
    vocab_size = max(num_distinct_unigrams - 1, 0)
    weights = _fit_interpolation_weights(
        blocks_with_counts, order, num_train_tokens - num_tuning_tokens, vocab_size
    )
    scores = blocks_with_counts.map(
        _NgramModel(order, num_train_tokens, vocab_size, weights).score, _RESULT_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def fit_mixture_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights with EM. Rows of `estimates` are components; columns are observations weighted by `counts`.

    Each component gets a pseudocount of one so that no weight reaches zero.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    for _ in range(_EM_ROUNDS):
        expected_counts = weights * (estimates @ (counts / (weights @ estimates))) + 1
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            break
    return weights


class _TokenizedBlock:
    """A block's documents as one flat sequence, each contributing a start marker, its words and an end token."""

    def __init__(self, block: Block):
        self._block = block
        self._slots = block.words.lengths + 2
        offsets = lengths_to_offsets(self._slots)
        self._hashes = np.zeros(offsets[-1], np.uint64)
        self._hashes[offsets[:-1]], self._hashes[offsets[1:] - 1] = _START, _END
        self._starts = offsets[:-1]
        self.is_token = self._hashes != _START
        self._hashes[self._hashes == 0] = block.words.hashes()

    def has_role(self, role: str) -> np.ndarray:
        return np.repeat(self._block[role].to_numpy(zero_copy_only=False), self._slots)

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position, left-padding documents with start markers."""
        pad_positions = np.repeat(self._starts, n - 1)
        is_original = np.insert(np.ones(len(self._hashes), bool), pad_positions, False)
        return window_hashes(np.insert(self._hashes, pad_positions, _START), n)[
            is_original[n - 1 :]
        ][None]

    def counts(self, n: int) -> np.ndarray:
        """Return the count of each position's n-gram in the training set and in its tuning subset."""
        return decode_totals(self.ngrams(n), self._block[f"counts_{n}"])


@dataclass(frozen=True)
class _NgramModel:
    order: int
    tokens: int
    vocabulary: int
    weights: np.ndarray

    def score(self, block: Block) -> dict:
        tokenized = _TokenizedBlock(block)
        positions = np.flatnonzero(tokenized.is_token)
        counts = [tokenized.counts(n)[0].copy() for n in range(1, self.order + 1)]
        buckets, estimates = _estimate_probabilities(counts, positions, self.tokens)
        probability = self.weights[buckets, 0] / (self.vocabulary + 1)
        for n, estimate in enumerate(estimates, 1):
            probability += self.weights[buckets, n] * estimate
        unigram_counts = counts[0][positions]
        n_tokens = block.words.lengths + 1
        sum_per_doc = partial(reduce_runs, np.add, lengths=n_tokens)
        return {
            "doc_id": block["doc_id"],
            "held_out": ~block["training"].to_numpy(zero_copy_only=False),
            "n_tokens": n_tokens,
            "n_known": sum_per_doc(np.sign(unigram_counts)),
            "train_tokens": np.full(len(n_tokens), self.tokens),
            "base_score": sum_per_doc(
                np.log10((unigram_counts + 1) / (self.tokens + self.vocabulary + 1))
            ),
            "score": sum_per_doc(np.log10(probability)),
        }


def _extract_ngram_counts(block: Block, n: int) -> KeyCounts:
    tokenized = _TokenizedBlock(block)
    return tokenized.ngrams(n), np.stack(
        [tokenized.has_role("training"), tokenized.has_role("tuning")]
    )


def _count_tokens(block: Block) -> dict:
    n_tokens = block.words.lengths + 1
    return {
        role: [n_tokens[block[role].to_numpy(zero_copy_only=False)].sum()]
        for role in ("training", "tuning")
    }


def _estimate_probabilities(
    counts: Sequence[np.ndarray], positions: np.ndarray, total_tokens: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the bucket and per-order maximum-likelihood estimates for each of the given positions.

    Every context is followed by a token, so its count equals that of the (n-1)-gram ending at the previous position.
    """
    buckets = np.zeros(len(positions), np.int64)
    estimates = []
    context_counts = np.full(len(positions), total_tokens)
    for n, ngram_counts in enumerate(counts, 1):
        buckets = np.where(
            context_counts > 0, n * _COUNT_LEVELS + np.frexp(context_counts)[1], buckets
        )
        estimates.append(ngram_counts[positions] / np.maximum(context_counts, 1))
        context_counts = ngram_counts[positions - 1]
    return buckets, estimates


def _fit_interpolation_weights(
    blocks_with_counts: WordBlocks,
    order: int,
    num_retained_tokens: int,
    vocab_size: int,
) -> np.ndarray:
    """Fit one row of weights per bucket: the uniform weight, then one per order. Unseen contexts get zero weight."""
    estimate_cols = [f"estimates_{n}" for n in range(1, order + 1)]

    def build_tuning_cells(block: Block) -> dict:
        tokenized = _TokenizedBlock(block)
        positions = np.flatnonzero(tokenized.is_token & tokenized.has_role("tuning"))
        retained_counts = [
            np.subtract(*tokenized.counts(n)) for n in range(1, order + 1)
        ]
        cells, estimates = _estimate_probabilities(
            retained_counts, positions, num_retained_tokens
        )
        for index, estimate in enumerate(estimates):
            with np.errstate(divide="ignore"):
                quantized = np.minimum(
                    np.rint(-_STEPS_PER_OCTAVE * np.log2(estimate)), _ZERO_STEP
                )
            cells |= quantized.astype(np.int64) << (_BUCKET_BITS + index * _STEP_BITS)
        cells, cell_indexes, token_counts = np.unique(
            cells, return_inverse=True, return_counts=True
        )
        estimate_sums = {
            name: np.bincount(cell_indexes, estimate)
            for name, estimate in zip(estimate_cols, estimates)
        }
        return {
            "bucket": cells % (1 << _BUCKET_BITS),
            "cell": cells,
            "tokens": token_counts,
            **estimate_sums,
        }

    def fit_bucket(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        token_counts = table["tokens"].to_numpy()
        means = [
            table[name].to_numpy() / token_counts
            for name in estimate_cols[: bucket // _COUNT_LEVELS]
        ]
        bucket_weights = fit_mixture_weights(
            np.array([np.full(len(token_counts), 1 / (vocab_size + 1)), *means]),
            token_counts,
        )
        return pa.table({"bucket": [bucket], "weights": [bucket_weights]})

    cells = blocks_with_counts.map(
        build_tuning_cells,
        "bucket long, cell long, tokens long, "
        + " double, ".join(estimate_cols)
        + " double",
    )
    cell_totals = cells.groupBy("bucket", "cell").agg(
        *(F.sum(name).alias(name) for name in ("tokens", *estimate_cols))
    )
    fitted_weights = dict(
        stage(
            cell_totals.groupBy("bucket").applyInArrow(
                fit_bucket, "bucket long, weights array<double>"
            )
        ).collect()
    )

    weights = np.zeros(((order + 1) * _COUNT_LEVELS, order + 1))
    for bucket, row in enumerate(weights):
        # Buckets with no tuning tokens fall back to the nearest fitted bucket of the same order, or to equal weights.
        bucket_order = bucket // _COUNT_LEVELS
        candidates = sorted(
            other for other in fitted_weights if other // _COUNT_LEVELS == bucket_order
        )
        row[: bucket_order + 1] = (
            fitted_weights[min(candidates, key=lambda other: abs(other - bucket))]
            if candidates
            else 1 / (bucket_order + 1)
        )
    return weights
