"""Tests for each stage of the corpus pipeline. The injected documents are synthetic."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import count, count_distinct

import corpus_pipeline
from chargelens.distributed.workspace import materialize
from chargelens.llm.tables import read_corpus_table
from tests.support.compare import read_table_rows

TOXIC, NO_LETTERS, NO_TEXT, COPY, NEAR_COPY, REPEATED = range(5000, 5006)


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    non_toxic_ids = {
        row["doc_id"]
        for row in read_table_rows(sample_dir, "labels")
        if not row["toxic"]
    }
    english_rows = [
        row for row in read_table_rows(sample_dir, "documents") if row["lang"] == "en"
    ]
    text = next(
        row["text"]
        for row in english_rows
        if row["doc_id"] in non_toxic_ids and 2000 < len(row["text"]) < 3000
    )
    injected_rows = [
        (
            TOXIC,
            f"{text} You stupid worthless idiot and pathetic clown, disgusting trash.",
        ),
        (NO_LETTERS, "12 34"),
        (NO_TEXT, None),
        (COPY, text),
        (NEAR_COPY, f"{text} The end."),
        *[(REPEATED, " ".join(reversed(text.split())))] * 2,
        (None, " ".join(sorted(text.split()))),
    ]
    df = read_corpus_table(spark, sample_dir, "documents")
    df = df.unionByName(
        spark.createDataFrame(injected_rows, ["doc_id", "text"]),
        allowMissingColumns=True,
    )
    df = df.selectExpr("*", "1 AS score", "2 AS position")

    id_counts = {}
    stage_files = {}
    input_dtypes = df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = materialize(stage(spark, df, sample_dir))
        id_counts[name] = Counter(df.select("doc_id").toArrow()["doc_id"].to_pylist())
        stage_files[name] = sorted(df.inputFiles())

    assert (
        TOXIC not in id_counts["toxicity"]
        and {NO_LETTERS, NO_TEXT} <= id_counts["toxicity"].keys()
    )
    assert id_counts["toxicity"].keys() - id_counts["language_id"].keys() == {
        NO_LETTERS,
        NO_TEXT,
    }
    assert non_toxic_ids <= id_counts["language_id"].keys()
    assert {COPY, NEAR_COPY} <= id_counts["language_id"].keys() - id_counts[
        "near_dedup"
    ].keys()
    assert id_counts["near_dedup"][REPEATED] == id_counts["near_dedup"][None] == 1
    assert (
        set(id_counts["source_mix"].values()) == {1, 2}
        and id_counts["source_mix"].keys() < id_counts["near_dedup"].keys()
    )
    assert (
        id_counts["sentencepiece"] == id_counts["source_mix"]
        and df.filter("NOT lossless").isEmpty()
    )

    mixed_ids = [
        key
        for path in stage_files["source_mix"]
        for key in pq.read_table(path)["doc_id"].to_pylist()
    ]
    assert df.select("training_index", "doc_id").orderBy(
        "training_index"
    ).collect() == list(enumerate(mixed_ids))
    copy_counts_df = (
        df.filter("n_pieces > 1000")
        .groupBy("doc_id")
        .agg(count("*"), count_distinct("piece_ids"))
    )
    assert {tuple(counts) for _, *counts in copy_counts_df.collect()} == {
        (1, 1),
        (2, 2),
    }


def test_run_is_independent_of_partitioning_and_removes_intermediate_tables(
    spark, sample_dir
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_tables = set(checkpoint_dir.rglob("table-*"))
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    other_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    first_df, second_df = [
        corpus_pipeline.run(session, sample_dir).orderBy("training_index")
        for session in (spark, other_session)
    ]
    assert first_df.toArrow().equals(second_df.toArrow())
    assert len(set(checkpoint_dir.rglob("table-*")) - existing_tables) == 2


def test_empty_corpus_returns_no_rows(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        read_corpus_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
