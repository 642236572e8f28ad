"""Detect and redact personally identifiable information (PII) by bootstrapping, using only DataFrame functions.

The seeds are emails, IP addresses, card numbers and phone numbers that pass strict validation. The words preceding a
seed are its lexical patterns. Patterns and identifier-like instances form a bipartite graph and are scored
alternately. A pattern's confidence is the fraction of its occurrences in the corpus that precede a high-confidence
instance; an instance's confidence is the noisy-OR of the trusted patterns that precede it. New instances provide
evidence for new patterns in the next round. Finally, any instance that follows a trusted pattern is reported as an
"identifier".
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.expressions import let
from stallbook.llm.staging import stage_for_join, stage

IDENTIFIER = "identifier"

_CONTEXT_WORD = r"\p{L}+"
_CONTEXT_CHARACTERS = 80
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Pattern learning settings. `doubt` is a smoothing pseudocount of occurrences not followed by an instance."""

    rounds: int = 4
    min_instances: int = 3
    min_confidence: float = 0.5
    doubt: float = 2.0


@dataclass(frozen=True)
class _PiiRecognizer:
    """Recognizer for one PII type: a prefilter regex (`clue`), a match regex (`pattern`) and a validator (`accepts`)."""

    name: str
    clue: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda _: F.lit(True)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    return F.length(_extract_digits(value)).between(14, 19) & (
        F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


# Lookbehinds anchor each match to the start of a run or the end of the previous match, and possessive quantifiers avoid
# a backtracking stack. Neither changes the matches; they keep matching linear on very long runs of letters or digits.
_RECOGNIZERS = (
    _PiiRecognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    _PiiRecognizer(
        "ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip
    ),
    _PiiRecognizer("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card),
    _PiiRecognizer("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    _PiiRecognizer(
        IDENTIFIER,
        "[0-9@_]",
        r"(?<![\w.@/%+-])(?=[A-Za-z./%+-]*+[0-9@_])[\w.@/%+-]{4,}\w",
    ),
)
_PREFILTER_PATTERN = "[0-9@_]"
SEED_KINDS = tuple(recognizer.name for recognizer in _RECOGNIZERS[:-1])


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add a `spans` column locating PII in the full `text`, as structs of `kind`, `start` and `end`.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start, then by kind in
    `SEED_KINDS` order. Each seed recognizer finds its leftmost non-overlapping matches and drops those that fail
    validation. Seeds of different kinds may overlap, but an identifier never overlaps a seed.

    A null or empty text has no spans. Duplicate rows get the same spans, and `doc_id` may be null or duplicated.
    Other columns are preserved, but an existing `spans` column is overwritten.
    """
    row = F.col("row").withField(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    )
    return _with_spans(docs, config).select(row.alias("row")).select("row.*")


def redact(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as "[EMAIL]", preserving all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. If given, `length_column` is updated to the
    length of the redacted text. Rows without spans, including those with null text, are unchanged.
    """

    def with_text(text: Column) -> Column:
        row = F.col("row").withField("text", text)
        if length_column is None:
            return row
        return row.withField(
            length_column, F.length(text).cast(docs.schema[length_column].dataType)
        )

    redacted_row = let(_mask_spans(F.col("row.text"), F.col("spans")), with_text)
    rows = F.array(
        F.when(F.col("spans").isNull(), F.col("row")).otherwise(redacted_row)
    )
    return _with_spans(docs, config).select(F.inline(rows))


def learn_patterns(
    mentions: DataFrame, docs: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return each trusted `pattern` and its `confidence`, given mentions with `instance`, `patterns` and `is_seed`."""
    edges = stage(
        mentions.select(
            F.explode("patterns").alias("pattern"), "instance", "is_seed", "n_rows"
        )
        .groupBy("pattern", "instance", "is_seed")
        .agg(F.sum("n_rows").alias("mentions"))
    )
    candidate_patterns = stage_for_join(
        edges.groupBy("pattern")
        .count()
        .filter(F.col("count") >= config.min_instances)
        .select("pattern")
    )
    occurrences = stage(_count_pattern_occurrences(docs, candidate_patterns))

    scored_edges = edges.filter("is_seed").withColumn("belief", F.lit(1.0))
    trusted_patterns = candidate_patterns.withColumn("confidence", F.lit(0.0)).filter(
        F.lit(False)
    )
    score = 0.0
    for _ in range(config.rounds):
        evidence = scored_edges.groupBy("pattern").agg(
            F.sum(F.col("mentions") * F.col("belief")).alias("hits"),
            F.count("*").alias("instances"),
        )
        confidence = F.col("hits") / (F.greatest("occurrences", "hits") + config.doubt)
        trusted_patterns = stage_for_join(
            evidence.filter(F.col("instances") >= config.min_instances)
            .join(occurrences, "pattern")
            .select("pattern", F.round(confidence, 9).alias("confidence"))
            .filter(F.col("confidence") >= config.min_confidence)
        )
        prev_score, (score,) = (
            score,
            trusted_patterns.agg(F.zeroifnull(F.sum("confidence"))).first(),
        )
        if score - prev_score < 1e-3:
            break
        instance_scores = (
            edges.filter("NOT is_seed")
            .join(trusted_patterns, "pattern")
            .groupBy("instance")
            .agg((1 - F.product(1 - F.col("confidence"))).alias("belief"))
        )
        scored_edges = (
            edges.join(stage_for_join(instance_scores), "instance", "left")
            .withColumn(
                "belief", F.when(F.col("is_seed"), 1.0).otherwise(F.col("belief"))
            )
            .filter("belief IS NOT NULL")
        )
    return trusted_patterns


def _with_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return each input row as a `row` struct with its `spans`, which are null if no PII was found."""
    mentions = stage(_extract_mentions(docs))
    trusted_patterns = learn_patterns(mentions, docs, config)
    candidates = mentions.filter("NOT is_seed").select(
        "*", F.explode("patterns").alias("pattern")
    )
    detected = mentions.filter("is_seed").unionByName(
        candidates.join(trusted_patterns, "pattern", "semi").drop("pattern")
    )
    kinds = F.lit([recognizer.name for recognizer in _RECOGNIZERS])
    spans = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "rank", "end"))),
        lambda span: F.struct(kinds[span["rank"]], span["start"], span["end"]),
    )
    spans_by_key = stage_for_join(
        detected.groupBy("key").agg(spans.cast(_SPANS_TYPE).alias("spans")),
        F.size("spans"),
    )
    return docs.select(_text_join_key().alias("key"), F.struct("*").alias("row")).join(
        spans_by_key, "key", "left"
    )


def _text_join_key() -> Column:
    """Build the join key between rows and their spans. Including the id avoids skew from duplicate texts."""
    return F.struct(F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract valid seeds and identifier-like instances that overlap no seed, with their offsets and patterns."""
    all_matches = F.concat(*(_find_matches(rank) for rank in range(len(_RECOGNIZERS))))
    matches = docs.filter(F.col("text").rlike(_PREFILTER_PATTERN)).select(
        _text_join_key().alias("key"), F.inline(all_matches)
    )
    # Deduplicate first so that a window partition never holds more than the matches of one text.
    matches = (
        matches.groupBy(*matches.columns)
        .agg(F.count("*").alias("n_rows"))
        .repartition("key")
    )
    end_offset = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("key", "rank").orderBy("nth")
    )
    valid_spans = (
        matches.withColumn("end", end_offset)
        .filter("accepted")
        .selectExpr(
            "*", "end - length AS start", f"rank < {len(SEED_KINDS)} AS is_seed"
        )
    )
    window = Window.partitionBy("key")
    overlaps_prev_seed = F.max(F.when(F.col("is_seed"), F.col("end"))).over(
        window.orderBy("start")
    ) > F.col("start")
    overlaps_next_seed = F.min(F.when(F.col("is_seed"), F.col("start"))).over(
        window.orderBy(F.desc("start"))
    ) < F.col("end")
    return (
        valid_spans.withColumn(
            "overlaps_seed", (overlaps_prev_seed | overlaps_next_seed).eqNullSafe(True)
        )
        .filter("is_seed OR NOT overlaps_seed")
        .select(
            "key", "rank", "start", "end", "is_seed", "instance", "patterns", "n_rows"
        )
    )


def _find_matches(rank: int) -> Column:
    """Find all matches for one recognizer. Spark reports no offsets, so each records the preceding `gap` length."""
    recognizer = _RECOGNIZERS[rank]
    text = F.col("text")

    def build_matches(gaps: Column) -> Column:
        def build_match(value: Column, index: Column) -> Column:
            context = _extract_context_words(
                F.right(gaps[index], F.lit(_CONTEXT_CHARACTERS))
            )
            return F.struct(
                F.lit(rank).alias("rank"),
                index.alias("nth"),
                F.length(gaps[index]).alias("gap"),
                F.length(value).alias("length"),
                recognizer.accepts(value).alias("accepted"),
                F.xxhash64(F.lower(value)).alias("instance"),
                let(context, _trailing_ngrams).alias("patterns"),
            )

        return F.transform(
            F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_match
        )

    return F.when(
        text.rlike(recognizer.clue),
        let(F.split(text, recognizer.pattern), build_matches),
    ).otherwise(F.array())


def _extract_context_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_CONTEXT_WORD), 0)


def _trailing_ngrams(words: Column) -> Column:
    """Return the trailing unigram and bigram."""
    last, second_last = (F.try_element_at(words, F.lit(-offset)) for offset in (1, 2))
    return F.array_compact(F.array(last, F.concat(second_last, F.lit(" "), last)))


def _count_pattern_occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count the occurrences of each pattern in the corpus, regardless of what follows it."""
    bigrams = let(
        _extract_context_words(F.col("text")),
        lambda words: F.arrays_zip(
            words.alias("word"), F.slice(words, 2, F.size(words)).alias("following")
        ),
    )
    return (
        docs.select(F.inline(bigrams).alias("word", "following"))
        .selectExpr("explode(array(word, concat(word, ' ', following))) AS pattern")
        .join(patterns, "pattern", "semi")
        .groupBy("pattern")
        .agg(F.count("*").alias("occurrences"))
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder. The text is sliced as UTF-32 for constant-time offset lookups."""

    def decode_slice(encoded: Column, start: Column, end: Column) -> Column:
        # The decoder strips a leading byte order mark, so prepend one to preserve any that is part of the text.
        segment = F.substring(
            encoded, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), segment), "UTF-32")

    def replace_spans(encoded: Column, max_ends: Column) -> Column:
        def build_masked_segment(span: Column, index: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, index - 1))
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= prev_end,
                F.concat(decode_slice(encoded, prev_end, span["start"]), placeholder),
            )

        suffix = decode_slice(
            encoded, F.element_at(max_ends, -1), F.length(encoded) / 4
        )
        return F.concat(
            F.array_join(F.transform(spans, build_masked_segment), ""), suffix
        )

    utf32_text = F.encode(F.make_valid_utf8(text), "UTF-32")
    return let(
        utf32_text,
        lambda encoded: let(
            _cumulative_max(spans["end"]),
            lambda max_ends: replace_spans(encoded, max_ends),
        ),
    )


def _cumulative_max(values: Column) -> Column:
    """Compute the running maximum of an array with a prefix scan that doubles the stride on each pass."""

    def apply_scan_step(maxima: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            maxima,
            lambda value, index: F.greatest(value, F.get(maxima, index - stride)),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")),
        values,
        apply_scan_step,
    )
