"""Mix sources according to target weights that change over the course of training.

A source's *schedule* lists its weights at evenly spaced positions from the start of training (0) to its end (1),
with linear interpolation in between. Its integral is the source's overall weight, which sets its token target.
The integral up to a position, scaled to that target, is the cumulative token demand. A source's documents are
shuffled into one repeating stream; each is placed at the position where demand reaches its token midpoint.
"""

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    element_at,
    floor,
    greatest,
    least,
    length,
    lit,
    nanvl,
    posexplode,
    regexp_count,
    regexp_extract,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from chargelens.distributed.groups import with_running_total
from chargelens.distributed.joins import join_null_safe
from chargelens.distributed.workspace import materialize, materialize_with_metrics
from chargelens.llm.frames import pack_columns, uniform, unpack_columns

_SLICES_PER_PARTITION = 16


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]], source: str = "source"
) -> DataFrame:
    """Assign schedules round-robin to sources sorted by code point, nulls last, and return (source, weights)."""
    sources = materialize(documents.select(col(source).alias("source")).distinct())
    numbered = with_running_total(
        sources, [], [asc_nulls_last("source")], lit(1), "number"
    )
    schedule_array = array(
        *[array(*[lit(float(weight)) for weight in weights]) for weights in schedules]
    )
    return numbered.select(
        "source",
        schedule_array[((col("number") - 1) % len(schedules)).cast("int")].alias(
            "weights"
        ),
    )


def plan_curriculum(
    documents: DataFrame,
    schedules: DataFrame,
    size: Column,
    *,
    source: str = "source",
    keys: Sequence[str] = ("doc_id",),
    budget_ratio: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's token ``target``, and the training ``positions`` of each row's copies.

    ``schedules`` holds (source, weights). A budget of ``budget_ratio`` times the total tokens is allocated by overall
    weight. Each source is capped at ``max_epochs`` times its size, and the excess is redistributed by weight.
    Documents are never split, so a source misses its target by at most half of its longest document.

    Null is treated as a regular source. A source with no schedule gets no tokens; one with several uses the largest.
    Null and negative weights and sizes count as 0, and a document of size 0 gets no position. The random order depends
    only on ``keys`` and ``seed``; duplicate rows are separate documents. Output columns overwrite same-named inputs.
    """
    n_slices = _SLICES_PER_PARTITION * int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tokens = greatest(size.cast("long"), lit(0))
    packed = pack_columns(
        documents, source=col(source), size=n_tokens, draw=uniform(*keys, seed=seed)
    )
    # Slice each source by the random draw, so no single task computes offsets for an entire source.
    packed = packed.withColumn("slice", floor(col("draw") * n_slices))
    slice_sizes = materialize(
        packed.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    )
    source_sizes = slice_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _allocate_token_budget(source_sizes, schedules, budget_ratio, max_epochs)
    slice_offsets = slice_sizes.withColumn(
        "start", _preceding_size_sum(Window.partitionBy("source").orderBy("slice"))
    )
    slice_offsets = materialize(join_null_safe(slice_offsets, targets, ["source"]))

    # The window's partition key is also the join key, so the documents are shuffled only once.
    slice_key = struct("source", "slice").alias("place")
    keyed = packed.select("row", "size", "draw", slice_key)
    keyed = keyed.withColumn(
        "offset",
        _preceding_size_sum(Window.partitionBy("place").orderBy("draw", "size")),
    )
    joined = keyed.join(
        slice_offsets.select(
            slice_key, "start", "source_size", "target", "weights", "areas"
        ),
        "place",
    )

    midpoint = col("start") + col("offset") + col("size") / 2
    epochs = sequence(lit(0), lit(max_epochs - 1))
    midpoints = transform(epochs, lambda epoch: midpoint + epoch * col("source_size"))
    within_target = F.filter(
        midpoints, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = transform(
        within_target, lambda offset: _inverse_cumulative_demand(offset / col("target"))
    )
    return unpack_columns(
        joined.withColumn("positions", positions),
        "size",
        "source_size",
        "target",
        "positions",
    )


def build_training_order(
    planned: DataFrame, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Explode a curriculum into one row per copy, with a zero-based ``epoch``, globally sorted by ``position``.

    These two columns replace ``positions`` and any same-named inputs. Equal positions are ordered by ``tie_breakers``.
    """
    exploded = planned.drop("epoch", "position").select(
        "*", posexplode("positions").alias("epoch", "position")
    )
    return exploded.drop("positions").orderBy("position", *tie_breakers)


def mix_sources(
    documents: DataFrame,
    schedules: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    **options: float,
) -> DataFrame:
    """Return the rows unchanged, sampled and ordered by ``plan_curriculum`` with word counts as token counts."""
    packed = pack_columns(documents, source=col(source), identity=xxhash64(key, text))
    planned = plan_curriculum(
        packed, schedules, word_count(col("row")[text]), keys=["identity"], **options
    )
    return unpack_columns(
        build_training_order(
            planned.select("row", "identity", "source", "positions"),
            ["identity", "source"],
        )
    )


def with_training_index(df: DataFrame) -> DataFrame:
    """Add ``training_index``: each row's zero-based index in a mix that was written as Parquet and read back.

    A sorted table's order is given by its file numbers and the row order within each file, but Spark reads files in any
    order. Storing it as a column preserves it downstream and distinguishes the copies of a repeated document.
    Only the per-file row counts are sorted, so the documents need no shuffle as long as Spark can broadcast the counts.

    Each input row produces exactly one output row, and an existing ``training_index`` is overwritten. Inputs that
    are not file-backed are materialized first, in their current order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        df = materialize(df)
        metadata = df.metadataColumn("_metadata")
    packed = pack_columns(
        df, file=metadata["file_path"], row_index=metadata["row_index"]
    )
    file_counts = materialize(
        packed.groupBy("file").agg((F.max("row_index") + 1).alias("n_rows"))
    )
    # File numbers overflow their zero padding in large tables, so sorting by name alone gives the wrong order.
    part_number = regexp_extract("file", r"/part-(\d+)[^/]*$", 1).try_cast("long")
    end_offsets = materialize(
        with_running_total(
            file_counts, [], [part_number, length("file"), col("file")], "n_rows", "end"
        )
    )
    index = col("end") - col("n_rows") + col("row_index")
    return unpack_columns(
        packed.join(end_offsets, "file").withColumn("training_index", index),
        "training_index",
    )


def _preceding_size_sum(window: Window) -> Column:
    return F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("size")


def _allocate_token_budget(
    source_sizes: DataFrame, schedules: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Allocate by water-filling: increase tokens per unit of weight until the uncapped sources use up the budget."""
    deduplicated_schedules = schedules.groupBy("source").agg(
        F.max("weights").alias("weights")
    )
    joined = join_null_safe(source_sizes, deduplicated_schedules, ["source"], "left")
    sources, [total_tokens] = materialize_with_metrics(
        _integrate_schedules(joined), F.sum("source_size")
    )
    weight = element_at("areas", -1)
    cap = col("source_size") * float(max_epochs)

    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_scale = (
            (budget_ratio * (total_tokens or 0) - (capped_tokens or 0))
            / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale < scale or math.isclose(next_scale, scale, rel_tol=1e-13):
            return sources.withColumn("target", least(weight * scale, cap))
        scale = next_scale


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Pad each schedule to at least two weights, and add ``areas``: its cumulative integral at each point."""
    raw_weights = when(
        F.size("weights") > 0, col("weights").cast("array<double>")
    ).otherwise(array(lit(0.0)))
    weights = transform(
        raw_weights, lambda weight: greatest(nanvl(weight, lit(0.0)), lit(0.0))
    )
    padded_weights = when(F.size(weights) > 1, weights).otherwise(
        concat(weights, weights)
    )
    cleaned = schedules.withColumn("weights", padded_weights)

    weights, n_segments = col("weights"), F.size("weights") - 1
    areas = aggregate(
        sequence(lit(1), n_segments),
        array(lit(0.0)),
        lambda acc, i: array_append(
            acc, acc[i - 1] + (weights[i - 1] + weights[i]) / 2 / n_segments
        ),
    )
    return cleaned.withColumn("areas", areas)


def _inverse_cumulative_demand(fraction: Column) -> Column:
    """Return the position where a source's piecewise quadratic demand reaches ``fraction`` (> 0) of its target."""
    weights = col("weights")
    areas = col("areas")
    n_segments = F.size("weights") - 1
    target_area = fraction * element_at(areas, -1)
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    remainder = (target_area - areas[segment]) * n_segments
    start_weight = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    weight_at_target = sqrt(
        greatest(start_weight * start_weight + 2 * slope * remainder, lit(0.0))
    )
    return (segment + 2 * remainder / (start_weight + weight_at_target)) / n_segments
