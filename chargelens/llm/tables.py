"""Reader for the corpus tables in a data directory.

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id, quality and toxic (0 or 1), for a subset of the documents
- ``embeddings``: vec_id, embedding
- ``pages``: page_id, url, html
- ``conversations``: conv_id, turn, role, text
"""

from pyspark.sql import DataFrame, SparkSession

from chargelens.sources.tables import get_table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table from Parquet."""
    return spark.read.parquet(get_table_path(data_dir, name))
