"""Helpers for merging a stream into a stored table and for stateful deduplication."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from chargelens.distributed.workspace import scratch_scope
from chargelens.session import ROCKSDB_STATE_STORE_CONFIG
from chargelens.sources.load_table import LoadTable


def merge_into(
    stream: DataFrame, table: LoadTable, merge: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Call ``merge`` for each micro-batch. Its writes to ``table`` must be idempotent.

    Batches are never skipped by batch ID: a retry creates no duplicates, and a new checkpoint loses no data.
    Scratch tables are cleaned up after each batch so they do not accumulate while the stream runs.
    """

    def merge_batch(batch: DataFrame, _: int) -> None:
        with scratch_scope(table.spark):
            merge(batch)

    return stream.writeStream.foreachBatch(merge_batch).option(
        "checkpointLocation", f"{table.path}.checkpoint"
    )


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row per key, no matter how late duplicates arrive.

    The unbounded state would outgrow the heap, so this enables the RocksDB state store for the session, unless
    a state store is already configured.
    """
    conf = stream.sparkSession.conf
    for key, value in ROCKSDB_STATE_STORE_CONFIG.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    return stream.dropDuplicates(keys)
