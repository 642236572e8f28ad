"""Toxicity scoring using a support vector machine (SVM) with a subsequence kernel.

The kernel compares words, and a text's score is its maximum word score, so text length does not dilute an insult.
Training uses sentence- or document-level labels, with no word-level labels. The model is a multiple-instance SVM
(Andrews et al., 2002): every word in a clean text is a negative example, and each toxic text contributes its
highest-scoring word (the witness) as a positive. Training alternates between selecting witnesses and hard negatives,
which also serve as the Nyström landmarks, and fitting the SVM to them.
"""

from __future__ import annotations

import pickle
import zlib
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.staging import stage_for_join
from stallbook.llm.string_kernel import KernelFunction, Landmarks
from stallbook.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    reduce_runs,
    iter_text_batches,
)

# Longer words are split into windows of this many characters, with 50% overlap.
_WINDOW = 24
_MIN_SPELLED_OUT_LENGTH = 3
_STEM_LENGTHS = (3, 4, 5, 7)
_BATCH_BYTES = 4 << 20
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”‘’¡¿…"

# Data augmentation: frequent toxic words are also added as positives with one of these characters inserted. Strings
# of just their first and last letters, which the kernel also rates as similar, are added as negatives.
_OBFUSCATION_CHARS = "*.-_1x"
_VOTES_PER_DISGUISE, _MAX_DISGUISES = 4, 8


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. The sample is capped at `max_texts` texts and `max_characters` characters per class.

    `decay` is the kernel's gap decay factor, `cost` is the SVM's error penalty (C), and `slope` is the steepness of
    the sigmoid that maps margins to scores.
    """

    max_texts: int = 3_000
    max_characters: int = 12_000_000
    landmarks: int = 512
    decay: float = 0.6
    cost: float = 10.0
    rounds: int = 4
    negatives_per_round: int = 1_000
    slope: float = 6.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """`margin` is the per-word decision function. If it is None (e.g. single-class training), texts score `prior`."""

    margin: KernelFunction | None
    slope: float = 1.0
    prior: float = 0.0

    def score(self, text: Column) -> Column:
        """Score each full text from 0 to 1. Null texts and texts without words score 0."""

        @F.arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            batches = iter_text_batches(
                [pa.record_batch({"text": texts})], _BATCH_BYTES
            )
            return pa.array(
                np.concatenate(
                    [[], *(self.score_texts(batch["text"]) for batch in batches)]
                )
            )

        # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for every filter on the result.
        return predict_toxicity.asNondeterministic()(_sanitize_text(text))

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Score an in-memory array of texts. Local equivalent of `score`."""
        units = _ScoringUnits.of(texts)
        if self.margin is None:
            return np.where(units.lengths > 0, self.prior, 0.0)
        return (
            1 + np.tanh(self.slope * units.worst(self.margin(units.strings)) / 2)
        ) / 2


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the `text` in `docs`, joined on `doc_id` to the `toxic` label (1 or 0) in `labels`.

    Null ids and null labels are dropped, and an id with conflicting labels is toxic. Texts are deduplicated and other
    columns are ignored. Sampling is hash-based and therefore deterministic. The model is fitted in a single task.
    """
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(boolean(toxic)) AS toxic"))
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
    hashed_labels = matched_labels.withColumn(
        "turn", F.xxhash64("doc_id", F.lit(config.seed))
    )
    toxic_df, clean_df = (
        hashed_labels.filter(condition).orderBy("turn").limit(config.max_texts)
        for condition in ("toxic", "NOT toxic")
    )
    cumulative_window = Window.partitionBy("toxic").orderBy("turn", "text")
    sample_df = (
        docs.select("doc_id", _sanitize_text(F.col("text")).alias("text"))
        .join(stage_for_join(toxic_df.union(clean_df)), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"), F.min("turn").alias("turn"))
        .coalesce(1)
        .withColumn("characters", F.sum(F.length("text")).over(cumulative_window))
        .filter(F.col("characters") <= config.max_characters)
    )

    def fit_sample(table: pa.Table) -> pa.Table:
        table = table.sort_by([("toxic", "ascending"), ("characters", "ascending")])
        model = fit(table["text"].combine_chunks(), table["toxic"].to_numpy(), config)
        return pa.table({"model": [zlib.compress(pickle.dumps(asdict(model)))]})

    model_rows = sample_df.groupBy().applyInArrow(fit_sample, "model binary").collect()
    fields = pickle.loads(zlib.decompress(model_rows[0].model)) if model_rows else {}
    margin = fields.pop("margin", None)
    return ToxicityModel(margin and KernelFunction(**margin), **fields)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `score` column with the toxicity of `text`. Rows are scored independently."""
    return docs.withColumn("score", model.score(F.col("text")))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return docs.filter(model.score(F.col("text")) < threshold)


def fit(
    texts: pa.Array, is_toxic: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to an in-memory sample. Local equivalent of `train`."""
    units = _ScoringUnits.of(texts)
    pa.default_memory_pool().release_unused()
    toxic_mask = is_toxic & (units.lengths > 0)
    clean_mask = ~is_toxic & (units.lengths > 0)
    if not toxic_mask.any() or not clean_mask.any():
        return ToxicityModel(None, prior=float(toxic_mask.any()))

    rng = np.random.default_rng(config.seed)
    margins, confident_positives = _compute_initial_scores(units, toxic_mask)
    negative_pool = np.setdiff1d(
        units.codes[np.repeat(clean_mask, units.lengths)], confident_positives
    )
    negatives = rng.permutation(negative_pool)[: config.negatives_per_round]
    for _ in range(config.rounds):
        top_units = units.worst_unit(margins)
        positives, positive_counts = np.unique(
            np.append(top_units[toxic_mask], confident_positives), return_counts=True
        )
        hard_negatives = negative_pool[
            np.argsort(-margins[negative_pool], kind="stable")[
                : config.negatives_per_round
            ]
        ]
        negatives = np.union1d(negatives, hard_negatives)
        negative_counts = np.bincount(top_units[clean_mask], minlength=len(margins))[
            negatives
        ]

        words_to_augment = np.repeat(
            units.strings[positives],
            np.minimum(positive_counts // _VOTES_PER_DISGUISE, _MAX_DISGUISES),
        )
        obfuscated = [_obfuscate_word(word, rng) for word in words_to_augment]
        synthetic_negatives = [
            word[0] + word[-1] for word in words_to_augment if len(word) > 3
        ]
        top_positives = units.strings[
            positives[np.argsort(-positive_counts, kind="stable")][
                : config.landmarks // 2
            ]
        ]
        landmark_candidates = [
            *top_positives,
            *sorted(set(synthetic_negatives))[: config.landmarks // 16],
            *units.strings[hard_negatives],
        ]
        landmarks = Landmarks(landmark_candidates[: config.landmarks], config.decay)
        features = landmarks.features(
            [
                *units.strings[positives],
                *obfuscated,
                *synthetic_negatives,
                *units.strings[negatives],
            ]
        )
        weights = np.concatenate(
            [
                positive_counts,
                [1] * len(obfuscated),
                [-1] * len(synthetic_negatives),
                -np.maximum(negative_counts, 1),
            ]
        )
        decision_function = landmarks.function(
            *fit_linear_svm(features, config.cost * weights)
        )
        margins = decision_function(units.strings)
    return ToxicityModel(decision_function, config.slope)


def fit_linear_svm(
    features: np.ndarray, signed_costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the coefficients and intercept that minimise the squared hinge loss plus half their squared L2 norm.

    A row's label is the sign of its cost. Each Newton step is a ridge regression on the rows that violate the margin.
    """
    design_matrix = np.pad(features, ((0, 0), (0, 1)), constant_values=1)
    labels = np.sign(signed_costs)
    costs = np.abs(signed_costs)

    def hinge_loss(candidate: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - labels * (design_matrix @ candidate.astype(design_matrix.dtype)), 0
        )

    def objective(candidate: np.ndarray) -> float:
        return candidate @ candidate / 2 + costs @ hinge_loss(candidate) ** 2

    solution = np.zeros(design_matrix.shape[1])
    while True:
        is_active = hinge_loss(solution) > 0
        sqrt_weights = np.sqrt(2 * costs[is_active])
        scaled = design_matrix[is_active] * sqrt_weights[:, None]
        newton_solution = np.linalg.solve(
            scaled.T @ scaled + np.eye(len(solution)),
            sqrt_weights * labels[is_active] @ scaled,
        )
        next_solution = min(
            (
                solution + 0.5**halvings * (newton_solution - solution)
                for halvings in range(8)
            ),
            key=objective,
        )
        if objective(next_solution) > objective(solution) * (1 - 1e-5):
            return next_solution[:-1], float(next_solution[-1])
        solution = next_solution


@dataclass(frozen=True)
class _ScoringUnits:
    """Units to score in a batch of texts. `codes` indexes the distinct `strings`; `lengths` counts units per text."""

    strings: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _ScoringUnits:
        """Tokenize, join spelled-out words, lowercase, strip outer punctuation and split long words into windows."""
        words = _join_spelled_out_words(TokenizedTexts.of(texts))
        normalised = _strip_punctuation(
            pc.utf8_lower(words.vocabulary)
        ).dictionary_encode()
        strings = normalised.dictionary.to_numpy(zero_copy_only=False)
        word_lengths = pc.utf8_length(normalised.dictionary).to_numpy()
        window_counts = np.where(
            word_lengths > _WINDOW,
            (word_lengths - 1) // (_WINDOW // 2),
            np.sign(word_lengths),
        )
        offsets = lengths_to_offsets(window_counts)
        windows = np.repeat(strings, window_counts)
        for index in np.flatnonzero(window_counts > 1):
            starts = range(0, window_counts[index] * _WINDOW // 2, _WINDOW // 2)
            windows[offsets[index] : offsets[index + 1]] = [
                strings[index][start : start + _WINDOW] for start in starts
            ]
        per_string = pa.ListArray.from_arrays(
            offsets, np.arange(len(windows), dtype=np.int32)
        )
        per_word = per_string.take(normalised.indices).take(words.codes)
        return cls(
            windows,
            per_word.values.to_numpy(),
            np.diff(per_word.offsets.to_numpy()[lengths_to_offsets(words.lengths)]),
        )

    def worst(self, margins: np.ndarray) -> np.ndarray:
        """Return the highest margin in each text."""
        return reduce_runs(np.maximum, margins[self.codes], self.lengths, empty=-np.inf)

    def worst_unit(self, margins: np.ndarray) -> np.ndarray:
        """Return the index into `strings` of the highest-margin unit in each text."""
        order = np.argsort(margins, kind="stable")
        return order[
            reduce_runs(
                np.maximum, np.argsort(order).astype(np.int32)[self.codes], self.lengths
            )
        ]


def _strip_punctuation(words: pa.Array) -> pa.Array:
    """Strip outer punctuation, and inner punctuation when it alternates with other characters, as in "i.d.i.o.t"."""
    trimmed = pc.utf8_trim(words, _PUNCTUATION)
    is_dotted = pc.match_substring_regex(trimmed, r"^.(?:[[:punct:]].){2,}$")
    joined = pc.replace_substring_regex(trimmed.filter(is_dotted), "[[:punct:]]", "")
    return pc.replace_with_mask(trimmed, is_dotted, joined)


def _join_spelled_out_words(words: TokenizedTexts) -> TokenizedTexts:
    """Replace the first token in a run of single characters, such as "i d i o t", with the word that the run spells."""
    is_single_char = (
        pc.utf8_length(pc.utf8_rtrim(words.vocabulary, _PUNCTUATION)).to_numpy() == 1
    )[words.codes]
    continues_run = is_single_char & np.roll(is_single_char, 1)
    continues_run[lengths_to_offsets(words.lengths)[:-1][words.lengths > 0]] = False
    starts = np.flatnonzero(is_single_char & ~continues_run)
    ends = np.flatnonzero(is_single_char & ~np.roll(continues_run, -1)) + 1
    runs = pa.ListArray.from_arrays(
        lengths_to_offsets(ends - starts),
        words.vocabulary.take(words.codes[is_single_char]),
    )
    is_word = ends - starts >= _MIN_SPELLED_OUT_LENGTH
    joined_words = pc.binary_join(
        runs.filter(is_word), pa.scalar("", words.vocabulary.type)
    )
    codes = words.codes.copy()
    codes[starts[is_word]] = len(words.vocabulary) + np.arange(len(joined_words))
    return TokenizedTexts(
        pa.concat_arrays([words.vocabulary, joined_words]), codes, words.lengths
    )


def _compute_initial_scores(
    units: _ScoringUnits, toxic_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Score how strongly each string and its stem are associated with toxic texts, and find confident positives.

    These are repeated once per text containing them, and stay positives even if another word always outscores them.
    """
    codes_per_text = [
        np.unique(codes)
        for codes in np.split(units.codes, lengths_to_offsets(units.lengths)[1:-1])
    ]
    doc_freq = np.bincount(np.concatenate(codes_per_text), minlength=len(units.strings))
    # Near-duplicates share even their rarest words. Downweight them so they don't count as independent evidence.
    text_weights = np.array(
        [
            1 / np.sort(doc_freq[codes])[len(codes) // 16] if len(codes) else 0
            for codes in codes_per_text
        ]
    )
    weighted_lengths = text_weights * list(map(len, codes_per_text))
    base_rate = weighted_lengths[toxic_mask].sum() / weighted_lengths.sum()

    def score_association(group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        class_counts = np.zeros((2, group_ids.max() + 1))
        for codes, weight, is_toxic in zip(codes_per_text, text_weights, toxic_mask):
            class_counts[int(is_toxic), group_ids[codes]] += weight
        precision = np.clip(
            class_counts[1] / (class_counts.sum(axis=0) + 1e-9), base_rate, 1 - 1e-9
        )
        log_ratio = class_counts[1] * np.log(precision / base_rate) + class_counts[
            0
        ] * np.log((1 - precision) / (1 - base_rate))
        return (log_ratio * precision**2)[group_ids], precision[group_ids]

    unit_scores, precision = score_association(np.arange(len(units.strings)))
    strings = pa.array(units.strings)
    stems = (
        pc.utf8_slice_codeunits(strings, 0, length)
        .dictionary_encode()
        .indices.to_numpy()
        for length in _STEM_LENGTHS
    )
    confident_positives = np.flatnonzero(
        (unit_scores > np.log(len(units.strings))) & (precision > 0.9)
    )
    return unit_scores + np.max(
        [score_association(group_ids)[0] for group_ids in stems], axis=0
    ), np.repeat(confident_positives, doc_freq[confident_positives])


def _obfuscate_word(word: str, rng: np.random.Generator) -> str:
    """Insert or repeat a character at a random position to simulate filter evasion."""
    position = rng.integers(len(word))
    return (
        word[: position + 1]
        + rng.choice([*_OBFUSCATION_CHARS, word[position]])
        + word[position + 1 :]
    )


def _sanitize_text(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))
