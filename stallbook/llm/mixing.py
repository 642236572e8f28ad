"""Mix sources to target weights with pivotal sampling (Deville and Tillé, 1998), using only DataFrame functions.

All documents in a source have the same expected copy count, derived from the source's target. The integer part is
always included, and the fractional part is rounded by pivotal sampling. Each step transfers expected word count
between two documents, in a random direction, until one is selected or rejected. The undecided document is then paired
with the next. Every step preserves the total word count and both expectations, so a source deviates from its target
by at most half a document, whereas independent sampling would deviate by many documents.

Sampling runs in small groups, and each group's undecided document moves to the next level of a reduction tree, so no
task has to hold an entire source.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.expressions import let
from stallbook.llm.staging import stage_for_join, stage
from stallbook.llm.words import WORD_PATTERN

FAN_IN = 64


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute each document's copy count in the mix. Results are deterministic regardless of input partitioning.

    `docs` has `doc_id`, `source` and `text`; other columns are ignored. `weights` has `source` and `weight`. A budget
    of `share` times the total word count is allocated to sources by weight. Each source is capped at `max_copies`
    times its size, and the excess is redistributed among the others.

    Returns one row per input row: `doc_id`, `source`, `size` in words, `source_size`, the source's `target`,
    `copies`, and `taken` (the sampled word count).

    Null is treated as a regular source. A source without a positive weight is not sampled, and multiple weights for
    one source are summed. A null or empty text has size 0 and gets the integer part of its source's sampling rate.
    Duplicate rows count as separate documents, and ids may be null.
    """
    copy_counts = _compute_copy_counts(docs, weights, share, max_copies, seed, fan_in)
    return copy_counts.selectExpr(
        "*", "explode(sequence(0, n_rows - 1)) AS nth"
    ).selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "all_copies div n_rows + int(nth < all_copies % n_rows) AS copies",
        "size * copies AS taken",
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs` according to the copy counts from `plan_mix`, preserving all columns.

    Rows with the same id, source and text are interchangeable: an arbitrary one is used for all their copies.
    """
    selected = _compute_copy_counts(
        docs, weights, share, max_copies, seed, FAN_IN
    ).filter("all_copies > 0")
    copy_counts = stage_for_join(selected.select("key", "n_rows", "all_copies"))
    sampled = docs.select(_row_key().alias("key"), F.struct("*").alias("row")).join(
        copy_counts, "key"
    )
    deduplicated = sampled.filter("n_rows = 1").unionByName(
        sampled.filter("n_rows > 1").dropDuplicates(["key"])
    )
    return deduplicated.select(
        "row", F.explode(F.sequence(F.lit(1), "all_copies"))
    ).select("row.*")


def assign_weights_round_robin(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each distinct `source` a `weight` by cycling through `weights`, in code point order with nulls last.

    There may be as many sources as hosts, so they are numbered within range partitions using per-partition offsets.
    """
    sort_order = F.asc_nulls_last("source")
    sources = docs.select("source").distinct()
    partitioned = stage(
        sources.repartitionByRange(sort_order).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    offset = F.sum("count").over(Window.orderBy("slice")) - F.col("count")
    partition_offsets = F.broadcast(
        partitioned.groupBy("slice").count().select("slice", offset.alias("start"))
    )
    source_index = (
        F.col("start")
        + F.row_number().over(Window.partitionBy("slice").orderBy(sort_order))
        - 1
    )
    weight = F.get(F.lit(list(weights)), (source_index % len(weights)).cast("int"))
    return partitioned.join(partition_offsets, "slice").select(
        "source", weight.alias("weight")
    )


def compute_source_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add a `target` word count to each row, given its `source_size` and non-negative `weight`.

    Uses water-filling: each iteration caps the sources that reached their limit in the previous one and redistributes
    the remaining budget among the others.
    """
    max_words = F.col("source_size") * max_copies
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_words
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(share)
            - F.zeroifnull(F.sum(F.when(is_capped, max_words))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target",
                F.least(F.col("weight") * words_per_weight, max_words.cast("double")),
            )
        words_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped


def _row_key() -> Column:
    return F.unhex(
        F.md5(F.to_json(F.struct("doc_id", "source", F.xxhash64("text").alias("text"))))
    )


def _compute_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    share: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    """Return one row per `key` with its number of identical rows (`n_rows`) and their total copies (`all_copies`)."""
    if share < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "the share can't be negative, and a mix needs at least one copy and groups of two"
        )
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    doc_sizes = stage(
        docs.groupBy(
            _row_key().alias("key"), "doc_id", "source", word_count.alias("size")
        ).agg(F.count("*").alias("n_rows"))
    )
    word_totals = doc_sizes.selectExpr("source", "size * n_rows AS words", "1L AS keys")
    clean_weights = weights.selectExpr(
        "source", "greatest(nanvl(double(weight), 0D), 0D) AS weight"
    )
    sum_columns = {"source_size": "words", "keys": "keys", "weight": "weight"}
    sources = stage(
        word_totals.unionByName(clean_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            *(
                F.zeroifnull(F.sum(column)).alias(name)
                for name, column in sum_columns.items()
            )
        )
    )
    targets = stage_for_join(
        compute_source_targets(sources, share, max_copies).withColumnRenamed(
            "source", "of_source"
        )
    )
    expected_copies = doc_sizes.join(
        targets, F.expr("source <=> of_source")
    ).selectExpr(
        "*", "zeroifnull(try_divide(target, source_size)) * n_rows AS expected"
    )
    candidates = expected_copies.filter(
        "size > 0 AND expected > floor(expected)"
    ).selectExpr(
        "source",
        "keys",
        "struct(key, size, (expected - floor(expected)) * size AS mass) AS entrant",
    )
    (max_keys,) = sources.agg(F.zeroifnull(F.max("keys"))).first()
    selected_keys = _run_pivotal_sampling(
        candidates, max_keys, seed, fan_in
    ).withColumn("extra", F.lit(1))
    return expected_copies.join(selected_keys, "key", "left").selectExpr(
        *doc_sizes.columns,
        "source_size",
        "target",
        "floor(expected) + zeroifnull(extra) AS all_copies",
    )


def _run_pivotal_sampling(
    candidates: DataFrame, max_keys: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the `key` of each candidate whose copy count is rounded up."""
    selected_by_level, level = [], 0
    while level == 0 or fan_in**level < max_keys:
        level += 1
        n_groups = F.ceil(F.col("keys") / fan_in**level)
        group = F.pmod(
            F.xxhash64("entrant.key", F.lit(seed), F.lit(level)), n_groups
        ).alias("group")
        group_results = stage(
            candidates.groupBy("source", "keys", group)
            .agg(F.sort_array(F.collect_list("entrant")).alias("entrants"))
            .select(
                "source",
                "keys",
                F.inline(
                    F.array(_pivotal_sample_group(F.col("entrants"), seed, level))
                ),
            )
        )
        selected_by_level.append(
            group_results.select(F.explode("winners").alias("key"))
        )
        candidates = group_results.select("source", "keys", "entrant")
    # The last candidate in each source cannot be paired, so round it in the direction closer to the target.
    final_selected = candidates.filter("2 * entrant.mass >= entrant.size").select(
        "entrant.key"
    )
    return reduce(DataFrame.union, selected_by_level, final_selected)


def _pivotal_sample_group(candidates: Column, seed: int, level: int) -> Column:
    """Reduce a group to its selected keys (`winners`) and one undecided candidate (`entrant`).

    A candidate's `mass` is its expected number of sampled words.
    """

    def build_state(candidate: Column, mass: Column, selected_keys: Column) -> Column:
        return F.struct(
            candidate.withField("mass", mass).alias("entrant"),
            selected_keys.alias("winners"),
        )

    def apply_pivotal_step(acc: Column, incoming: Column) -> Column:
        current = acc["entrant"]
        selected_keys = acc["winners"]
        uniform_draw = (
            F.xxhash64(current["key"], incoming["key"], F.lit(seed), F.lit(level))
            / 2.0**64
            + 0.5
        )

        def redistribute_mass(total: Column) -> Column:
            def transfer_mass(receiver: Column, donor: Column) -> Column:
                rounded_up = build_state(
                    donor,
                    total - receiver["size"],
                    F.array_append(selected_keys, receiver["key"]),
                )
                return F.when(total >= receiver["size"], rounded_up).otherwise(
                    build_state(receiver, total, selected_keys)
                )

            min_mass = F.greatest(total - incoming["size"], F.lit(0.0))
            max_mass = F.least(total, current["size"])
            current_receives = (
                uniform_draw * (max_mass - min_mass) < current["mass"] - min_mass
            )
            return F.when(current_receives, transfer_mass(current, incoming)).otherwise(
                transfer_mass(incoming, current)
            )

        return let(current["mass"] + incoming["mass"], redistribute_mass)

    initial_state = build_state(
        candidates[0], candidates[0]["mass"], F.array().cast("array<binary>")
    )
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, apply_pivotal_step
    )
