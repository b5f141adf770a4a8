"""Filtering on columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``where``, but prevent predicate pushdown.

    Spark pushes a regular filter below earlier projections and inlines their expressions at every column
    reference in the condition, so filtering on a cleaned column would repeat the cleaning many times.
    Generating the filter column with ``explode`` acts as an optimization barrier.
    """
    return (
        df.withColumn("_keep", explode(array(condition))).filter("_keep").drop("_keep")
    )
