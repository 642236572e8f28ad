"""DataFrame helpers shared across operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallbook.errors import NoDataError, TooManyGroupsError
from stallbook.runtime import collect_bounded, create_local_dataframe, materialize

# Maximum Bloom filter size in 64-bit words. Caps the broadcast size and supports roughly 50 million keys.
BLOOM_WORDS = 1 << 22
# This load gives a false positive rate of about 3%.
_KEYS_PER_WORD = 8


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def first_match(conditions: Mapping[str, str]) -> Column:
    """Return the label of the first matching SQL condition, or null if none matches."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    return F.expr(f"CASE {branches} END")


def to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    measures: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot `measures` to long format, casting values to double. Nulls are kept."""
    stack_args = ", ".join(f"'{measure}', double({measure})" for measure in measures)
    return df.selectExpr(
        *id_cols, f"stack({len(measures)}, {stack_args}) AS ({name_col}, {value_col})"
    )


def evaluate_once(
    df: DataFrame, keep_cols: Sequence[str], expressions: Mapping[str, Column]
) -> DataFrame:
    """Select `keep_cols` and expensive `expressions`, preventing downstream filters from re-evaluating them.

    Catalyst inlines a projected expression into every filter it pushes down, but a generator acts as a barrier.
    """
    record = F.struct(
        *(expression.alias(name) for name, expression in expressions.items())
    )
    return df.select(*keep_cols, F.inline(F.array(record)))


def broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Materialize an aggregate for joins: broadcast it if it is small enough to collect, otherwise checkpoint it.

    A checkpoint is reshuffled for each join, which lets Spark split skewed partitions.
    """
    try:
        return F.broadcast(
            create_local_dataframe(
                summary.sparkSession, collect_bounded(summary), summary.schema
            )
        )
    except TooManyGroupsError:
        return materialize(summary)


def bloom_filter_by_keys(
    df: DataFrame, keys: DataFrame, key_col: str, n_keys: int | None = None
) -> DataFrame:
    """Keep the rows whose `key_col` value is in `keys`, plus some false positives, without shuffling `df`.

    Builds a Bloom filter in which each key sets four bits of one word. More keys only raise the false positive rate.
    Passing `n_keys` sizes the filter to fit, making the broadcast several times smaller but the filter less selective.
    """
    n_words = (
        BLOOM_WORDS
        if n_keys is None
        else min(n_keys // _KEYS_PER_WORD + 1, BLOOM_WORDS)
    )
    key_hash = f"xxhash64({key_col})"
    word_index = f"pmod(shiftright({key_hash}, 24), {n_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))" for i in range(4)
    )
    bloom = keys.groupBy(F.expr(word_index).alias("_word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return df.join(
        F.broadcast(bloom),
        F.expr(f"({word_index}) = _word AND (({bitmask}) & ~_bits) = 0"),
        "left_semi",
    )


def join_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join `summary` to `df` on `by`. Without join keys, add the summary's single row as literal columns."""
    if by:
        return null_safe_left_join(df, broadcast_if_small(summary), by)
    return join_collected_summary(df, collect_bounded(summary), summary.schema, by)


def join_collected_summary(
    df: DataFrame, summary: list[Row], schema: StructType, by: Sequence[str]
) -> DataFrame:
    """Join a summary that has already been collected to the driver. See `join_summary`."""
    if by:
        return null_safe_left_join(
            df,
            F.broadcast(create_local_dataframe(df.sparkSession, summary, schema)),
            by,
        )
    (summary_row,) = summary
    return df.withColumns(
        {
            field.name: F.lit(summary_row[field.name]).cast(field.dataType)
            for field in schema
        }
    )


def null_safe_left_join(
    df: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left join on the `by` columns using null-safe equality, so null keys match each other."""
    key_aliases = {key: f"_group_{key}" for key in by}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(
        summary.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop(*key_aliases.values())


def with_percentage(df: DataFrame, value_col: str) -> DataFrame:
    """Add each row's `percentage` of the `value_col` total, or 0 if that total isn't positive."""
    total = df.agg(F.sum(value_col).cast("double")).scalar()
    return df.withColumn(
        "percentage", F.when(total > 0, F.col(value_col) * 100 / total).otherwise(0.0)
    )


def labels(spark: SparkSession, label_col: str, values: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one row per label, for joining to reports that must include labels with no data."""
    return create_local_dataframe(
        spark, [(value,) for value in values], f"{label_col} string"
    )


def fill_missing_dates(
    daily: DataFrame, date_col: str, including: Sequence[date] = ()
) -> DataFrame:
    """Add a row of nulls for each date missing between the first and last dates of a daily summary.

    The range is extended to cover `including`. The summary is checkpointed, so its input is read only once.
    """
    daily = materialize(daily)
    date_literals = "".join(f"DATE'{day}', " for day in including)
    date_spine = daily.selectExpr(
        f"array({date_literals}min({date_col}), max({date_col})) AS ends"
    ).selectExpr(f"explode(sequence(array_min(ends), array_max(ends))) AS {date_col}")
    # Broadcast explicitly: Spark estimates the summary's size from its source table, but it has only one row per date.
    return date_spine.join(F.broadcast(daily), date_col, "left")


def date_bounds(df: DataFrame, date_col: str) -> tuple[date, date]:
    """Return the minimum and maximum of a date column."""
    min_date, max_date = df.agg(F.min(date_col), F.max(date_col)).first()
    if min_date is None:
        raise NoDataError(f"there is no row with a value for {date_col}")
    return min_date, max_date
