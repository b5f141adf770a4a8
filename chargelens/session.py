"""Build a SparkSession with the recommended configuration. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_CONFIG = {
    **ROCKSDB_STATE_STORE_CONFIG,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Medians aggregate many small groups; the default of 128 forces a fallback to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
    # A run repeats many plans, and generated code that stays cached also stays JIT-compiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("chargelens").config(
        map={**RECOMMENDED_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
