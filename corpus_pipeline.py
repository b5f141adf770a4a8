"""Convert raw documents to token IDs for training: filter, deduplicate, mix and tokenize.

Each stage takes a session, the previous stage's output and the data directory, whose ``documents`` and ``labels``
tables are used to train the two classifiers. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from chargelens.distributed.workspace import materialize_with_cleanup
from chargelens.llm import curriculum, language, near_duplicates, pieces, toxicity
from chargelens.llm.queries import SOURCE_SCHEDULES
from chargelens.llm.tables import read_corpus_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    training_tables = [
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    ]
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(*training_tables))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not confidently match any language in ``sf_dir``."""
    return language.filter_by_language(
        docs, language.fit_language_model(read_corpus_table(spark, sf_dir, "documents"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights, and sort the result into training order."""
    return curriculum.mix_sources(
        docs, curriculum.assign_schedules_round_robin(docs, SOURCE_SCHEDULES)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled SentencePiece IDs and flag whether they decode back to the original.

    ``training_index`` preserves the training order. It is part of the row key, so each copy of a repeated document
    is segmented independently.
    """
    indexed_docs = curriculum.with_training_index(docs)
    return pieces.encode_and_verify(
        indexed_docs, pieces.load_vocabulary(), keys=("doc_id", "training_index")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage.

    Once a stage's output is stored, its scratch tables and the previous stage's output are cleaned up.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        *upstream_stages, (_, last_stage) = stages
        return materialize_with_cleanup(
            spark, lambda: last_stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
