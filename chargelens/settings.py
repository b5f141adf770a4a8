"""Tuning settings read from the Spark session config. They affect how work is distributed, never the results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

MIB = 1024 * 1024


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows per group in a single task. Larger groups are split across tasks.
TASK_GROUP_ROWS = Setting("spark.chargelens.taskGroupRows", 200_000)

# Inputs up to this size on disk are cheaper to recompute than to materialize or check for skew.
SMALL_INPUT_BYTES = Setting("spark.chargelens.smallInputBytes", 16 * MIB)

# Price files above this size are split into parts that are parsed in parallel.
FILE_PART_BYTES = Setting("spark.chargelens.filePartBytes", 2 * MIB)
