"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    crc32,
    floor,
    get,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
    when,
)

from chargelens.distributed.workspace import materialize, scratch_path
from chargelens.llm import (
    curriculum,
    language,
    pieces,
    toxicity,
    warc_reader,
    warc_writer,
)
from chargelens.llm.frames import spread
from chargelens.llm.kmeans_tree import approximate_top_k
from chargelens.llm.knn_join import exact_top_k
from chargelens.llm.near_duplicates import near_duplicate_groups
from chargelens.llm.tables import read_corpus_table
from chargelens.llm.url_filter import apply_url_rules

# Weights at the start, middle and end of training. They average 5, 2 and 1: high weights decay, low ones ramp up.
SOURCE_SCHEDULES = ((6, 5, 4), (1.5, 2.5, 1.5), (0.5, 0.5, 2.5))

# Action, host and path of each URL rule.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the training curriculum, earliest first."""
    documents = spread(read_corpus_table(spark, data_dir, "documents"))
    sizes = materialize(
        documents.select(
            "doc_id", "source", curriculum.word_count("text").alias("size")
        )
    )
    plan = curriculum.plan_curriculum(
        sizes,
        curriculum.assign_schedules_round_robin(sizes, SOURCE_SCHEDULES),
        col("size"),
    )
    sampled_words = (col("size") * size("positions")).alias("taken")
    position_cols = [
        get("positions", 0).alias("first_position"),
        get("positions", 1).alias("repeat_position"),
    ]
    mix = plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        *position_cols
    )
    return mix.orderBy(asc_nulls_last("first_position"), "doc_id")


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a segmentation of each document and report whether it decodes to the original text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode_and_verify(documents, pieces.load_vocabulary())


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every 50th embedding's top 5 neighbours, excluding itself, by inner product of ``floor(256 * x)``."""

    def quantize(component: Column) -> Column:
        return when(
            F.abs(component) < float("inf"), floor(256 * component.cast("double"))
        )

    data = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "embedding", transform("embedding", quantize)
    )
    return exact_top_k(data.filter(col("vec_id") % 50 == 0), data, 5)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every 20th embedding's approximate top 20 neighbours by inner product, using the k-means tree."""
    data = read_corpus_table(spark, data_dir, "embeddings")
    return approximate_top_k(data.filter(col("vec_id") % 20 == 0), data, 20)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    model = language.fit_language_model(documents.filter(~col("held_out")))
    return language.identify_language(
        documents.select("doc_id", "held_out", "text"), model
    ).drop("text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in ZIP packages, then read them back and return each record's metadata."""
    packages = warc_writer.write_packages(
        read_corpus_table(spark, data_dir, "pages"), scratch_path(spark, "packages")
    )
    return warc_reader.read_records(warc_reader.read_indexes(packages)).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = toxicity.fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` and return each page's allow or block verdict."""
    rules = spark.tvf.inline(array(*[struct(*map(lit, rule)) for rule in URL_RULES]))
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules.toDF("action", "host", "path")).drop("url")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
