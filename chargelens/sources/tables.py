"""Read input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chargelens.schemas import INPUT_TABLE_SCHEMAS


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from ``INPUT_TABLE_SCHEMAS``."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
