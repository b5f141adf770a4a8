"""Export datasets for the site as directories of ``.json`` files, each containing one array of objects."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    from_json,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import NumericType, StructType

from chargelens.distributed.storage import StoragePath
from chargelens.sources.raw_store import create_file

OBJECTS_PER_FILE = 50_000

_FILE_NAME_TEMPLATE = "part-{task:06d}-{page:05d}.json"


def write_json_arrays(
    rows: DataFrame, path: str, objects_per_file: int = OBJECTS_PER_FILE
) -> None:
    """Overwrite the dataset at ``path``. Null fields are included, and file names sort in row order.

    Rows are serialized to JSON in the JVM. Each task concatenates them in batches and writes its files under their
    final names, so a retried task overwrites them. ``_SUCCESS`` is written once all files are complete.
    """
    output_dir = StoragePath(rows.sparkSession, path)
    store_uri = output_dir.uri()

    def write_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page, chunks in groupby(
            _paginate_batches(batches, objects_per_file), itemgetter(0)
        ):
            name = _FILE_NAME_TEMPLATE.format(
                task=TaskContext.get().partitionId(), page=page
            )
            with create_file({"store": store_uri, "path": name}) as file:
                for index, (_, objects) in enumerate(chunks):
                    joined = pc.binary_join(
                        pa.ListArray.from_arrays([0, len(objects)], objects), ",\n"
                    )
                    file.writelines([b",\n" if index else b"[", joined[0].as_buffer()])
                file.write(b"]\n")
            yield pa.record_batch({"name": [name]})

    _truncate_dataset(rows.sparkSession, path)
    objects = rows.select(
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("value")
    )
    observation = Observation()
    files = objects.mapInArrow(write_pages, "name string").observe(
        observation, count("*").alias("n_files")
    )
    files.write.format("noop").mode("append").save()
    if not observation.get["n_files"]:
        (output_dir / _FILE_NAME_TEMPLATE.format(task=0, page=0)).write(b"[]\n")
    (output_dir / "_SUCCESS").write(b"")


def _truncate_dataset(spark: SparkSession, path: str) -> None:
    """Clear the dataset by overwriting it with an empty DataFrame. An empty partitioned write creates no files."""
    writer = (
        spark.sql("SELECT 0 AS page, '' AS value WHERE false")
        .write.partitionBy("page")
        .mode("overwrite")
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(
        path
    )


def _paginate_batches(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[tuple[int, pa.Array]]:
    offset = 0
    for objects in (batch["value"].cast(pa.string()) for batch in batches):
        while len(objects):
            chunk = objects[: page_size - offset % page_size]
            yield offset // page_size, chunk
            objects = objects[len(chunk) :]
            offset = offset + len(chunk)


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported dataset, failing on any malformed file."""
    return spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")


def profile_json_arrays(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Return the object count, null count and sum (if numeric) for each field found in the exported files."""
    arrays = spark.read.text(path, wholetext=True)
    objects = from_json("value", "array<map<string, string>>", {"mode": "FAILFAST"})
    values = arrays.select(explode(objects).alias("object")).select(
        explode("object").alias("field", "value")
    )
    is_numeric = col("field").isin(
        [field.name for field in schema if isinstance(field.dataType, NumericType)]
    )
    return values.groupBy("field").agg(
        count("*").alias("n_objects"),
        count_if(col("value").isNull()).alias("n_null"),
        F.sum(when(is_numeric, col("value").cast("double"))).alias("total"),
    )
