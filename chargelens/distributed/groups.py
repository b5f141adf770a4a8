"""Exact medians, ranks and first rows per group, without loading a skewed group into a single task.

Regular groups need one shuffle on the key. Skewed groups, those above ``TASK_GROUP_ROWS``, are detected
up front and range-partitioned by value. Both paths are exact, so skew detection can use a sample
without affecting the results.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    get,
    shiftright,
    sort_array,
    spark_partition_id,
)

from chargelens.distributed.joins import join_null_safe
from chargelens.distributed.workspace import is_small, materialize, task_count
from chargelens.functions import ColumnOrName
from chargelens.settings import TASK_GROUP_ROWS

# Expected number of sampled rows for a group at the size limit. Groups with over half as many count as skewed.
_SAMPLED_ROWS_AT_LIMIT = 100


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group. Spark keeps only one row per group in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(col("_position") == 1)
        .drop("_position")
    )


def top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with ``result_rank`` prepended. Only those rows move to a single partition."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(rank.alias("result_rank"), "*")


def aggregate_groups(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    medians: Mapping[str, str],
    distinct_counts: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with the given ``aggregates``, exact medians and exact distinct counts.

    ``medians`` and ``distinct_counts`` map output names to input columns, and ignore nulls. Large inputs
    are scanned more than once, so call ``materialize_if_large`` first if ``df`` is expensive to compute.

    ``partition_by`` is a subset of the keys to repartition non-skewed groups by, so that a downstream
    window over those keys avoids another shuffle.
    """
    distinct_counts = distinct_counts or {}
    regular, skewed = _split_skewed_groups(df, keys)
    if partition_by:
        regular = regular.repartition(task_count(df), *partition_by)
    summary = regular.groupBy(*keys).agg(
        *aggregates,
        *[
            sort_array(collect_list(column)).alias(name)
            for name, column in medians.items()
        ],
        *[
            F.size(collect_set(column)).cast("long").alias(name)
            for name, column in distinct_counts.items()
        ],
    )
    summary = summary.withColumns(
        {name: _median_of_sorted(col(name)) for name in medians}
    )
    if skewed is None:
        return summary

    skewed_summary = skewed.groupBy(*keys).agg(
        count("*").alias("_rows"),
        *aggregates,
        *[
            count_distinct(column).alias(name)
            for name, column in distinct_counts.items()
        ],
    )
    for name, column in medians.items():
        skewed_summary = join_null_safe(
            skewed_summary, _sliced_median(skewed, keys, column, name), keys, "left"
        )
    return summary.unionByName(skewed_summary.drop("_rows"))


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight: ColumnOrName,
    output_column: str,
) -> DataFrame:
    """Add the running total of ``weight`` per group, including the current row. ``order_by`` must have no ties."""
    regular, skewed = _split_skewed_groups(df, keys)
    totals = regular.withColumn(output_column, _cumulative_sum(weight, keys, order_by))
    if skewed is None:
        return totals
    return totals.unionByName(
        _sliced_running_total(skewed, keys, order_by, weight, output_column).drop(
            "_group_total"
        )
    )


def _split_skewed_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into ``(regular, skewed)`` by group size. ``skewed`` is None if no skew is detected."""
    if is_small(df):
        return df, None
    limit = TASK_GROUP_ROWS.of(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / limit)
    sample_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("_sampled"))
    )
    skewed_keys = materialize(
        sample_counts.filter(col("_sampled") > limit * fraction / 2)
    )
    if skewed_keys.isEmpty():
        return df, None
    if not keys:
        return df.limit(0), df
    return join_null_safe(df, skewed_keys, keys, "anti"), join_null_safe(
        df, skewed_keys, keys, "semi"
    )


def _median_of_sorted(sorted_values: Column) -> Column:
    size = F.size(sorted_values)
    lower, upper = (
        get(sorted_values, shiftright(index, 1)) for index in (size - 1, size)
    )
    return lower / 2 + upper / 2


def _cumulative_sum(
    weight: ColumnOrName, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window)


def _sliced_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight: ColumnOrName,
    output_column: str,
) -> DataFrame:
    """Range-partition groups into slices and offset each slice's running total by the sum of preceding slices."""
    partitioned = df.repartitionByRange(task_count(df), *keys, *order_by)
    # Every job resamples the range boundaries, so materialize to give both consumers the same slices.
    sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))
    slice_keys = [*keys, "_slice"]
    slice_totals = sliced.groupBy(*slice_keys).agg(F.sum(weight).alias("_slice_total"))
    offsets = slice_totals.select(
        *slice_keys,
        (_cumulative_sum("_slice_total", keys, ["_slice"]) - col("_slice_total")).alias(
            "_offset"
        ),
        F.sum("_slice_total").over(Window.partitionBy(*keys)).alias("_group_total"),
    )
    total = col("_offset") + _cumulative_sum(weight, slice_keys, order_by)
    return (
        join_null_safe(sliced, offsets, slice_keys)
        .withColumn(output_column, total)
        .drop("_slice", "_offset")
    )


def _sliced_median(
    df: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Compute each group's exact median from the cumulative counts of its distinct values."""
    value_counts = (
        df.filter(col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(count("*").alias("_repeats"))
    )
    cumulative_counts = _sliced_running_total(
        value_counts, keys, [column], "_repeats", "_through"
    )
    midpoint = col("_group_total") / 2
    middle_values = cumulative_counts.filter(
        midpoint.between(col("_through") - col("_repeats"), col("_through"))
    )
    return middle_values.groupBy(*keys).agg(
        (F.min(column) / 2 + F.max(column) / 2).alias(output_column)
    )
