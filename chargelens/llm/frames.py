"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    try_element_at,
    xxhash64,
)

from chargelens.distributed.workspace import is_small

MAX_CLASSES = 1024


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input that Spark would read in a single task across all cores, before expensive per-row work."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_small(df)
        else df
    )


def pack_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with ``temp_cols``."""
    return df.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in temp_cols.items()],
    )


def unpack_columns(packed: DataFrame, *output_cols: str) -> DataFrame:
    """Restore the input columns, followed by ``output_cols``, which replace any columns of the same name."""
    input_cols = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in output_cols
    ]
    return packed.select(
        *[col("row")[name].alias(name) for name in input_cols], *output_cols
    )


def uniform(*keys: Column | str, seed: int = 0) -> Column:
    """Return a deterministic pseudorandom number in [0, 1), derived from the keys and the seed."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def class_sizes(df: DataFrame) -> dict:
    """Count the rows for each non-null ``label``. Raise ``ValueError`` if there are more than ``MAX_CLASSES`` labels."""
    label_counts = (
        df.filter(col("label").isNotNull())
        .groupBy("label")
        .count()
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(label_counts) > MAX_CLASSES:
        raise ValueError(f"A classifier can learn at most {MAX_CLASSES} labels.")
    return dict(sorted(label_counts))


def sample_classes(df: DataFrame, label_counts: dict, max_per_class: int) -> DataFrame:
    """Sample up to ``max_per_class`` distinct rows per ``label`` in ``label_counts``, keeping the lowest ``draw`` values.

    Rows whose uniform draw is far too high are filtered out first, so the shuffle size is independent of the input size.
    """
    fraction_entries = [
        lit(value)
        for label, count in label_counts.items()
        for value in (label, 2 * max_per_class / count)
    ]
    if not fraction_entries:
        return df.limit(0)
    candidates = df.filter(
        col("draw") < try_element_at(create_map(*fraction_entries), col("label"))
    ).distinct()
    rank = row_number().over(Window.partitionBy("label").orderBy("draw", *df.columns))
    return (
        candidates.withColumn("place", rank)
        .filter(col("place") <= max_per_class)
        .drop("place")
    )
