"""Tests for the language and toxicity classifiers. The two toy languages and the insults are synthetic."""

import random

import pytest

from chargelens.llm import queries
from chargelens.llm.frames import class_sizes, sample_classes, uniform
from chargelens.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from chargelens.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.support.compare import read_table_rows

SYLLABLES = {"soft": ["la", "mi", "no", "lé"], "hard": ["krk", "tz", "gr", "üx"]}


def generate_text(language, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_df_with_conflicting_columns(spark, texts):
    rows = [(text, "mine", index) for index, text in enumerate(texts)]
    return spark.createDataFrame(rows, "text string, score string, row int").coalesce(2)


def test_identifies_language_of_edge_case_and_long_texts(spark):
    examples = [
        (generate_text(language, 30, seed), language)
        for language in SYLLABLES
        for seed in range(20)
    ]
    edge_cases = [(None, "soft"), ("123", "digits"), ("unlabelled", None), examples[0]]
    model = fit_language_model(
        spark.createDataFrame(examples + edge_cases, ["text", "lang"]), steps=150
    )
    assert model.languages == ("hard", "soft")

    mixed_language_text = (
        f"{generate_text('soft', 5000)} {generate_text('hard', 100_000)}"
    )
    documents = make_df_with_conflicting_columns(
        spark, [None, "", "12 + 3 🩸", "lami nolé", "lami nolé", mixed_language_text]
    )
    predictions = identify_language(documents, model).orderBy("row").collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "soft",
        "soft",
        "hard",
    ]
    assert [row.score for row in predictions] == pytest.approx(
        [0, 0, 0, 1, 1, 0.95], abs=0.03
    )
    assert filter_by_language(documents, model).drop("text").collect() == [
        ("mine", 3),
        ("mine", 4),
        ("mine", 5),
    ]
    assert filter_by_language(documents, model, languages=("hard",)).count() == 1
    assert identify_language(documents.limit(0), model).collect() == []


def test_language_model_is_independent_of_row_order_and_partitioning(spark):
    rows = [
        (generate_text(language, 30, seed), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    input_dfs = [
        spark.createDataFrame(rows, ["text", "lang"]),
        spark.createDataFrame(rows[::-1], ["text", "lang"]),
    ]
    first_model, second_model = [
        fit_language_model(
            documents.repartition(n_partitions), max_examples=20, steps=50
        )
        for documents, n_partitions in zip(input_dfs, (1, 5))
    ]
    assert (first_model.filters == second_model.filters).all() and (
        first_model.output == second_model.output
    ).all()


def test_language_is_undetermined_without_training_examples(spark):
    model = fit_language_model(spark.createDataFrame([], "text string, lang string"))
    assert identify_language(
        make_df_with_conflicting_columns(spark, ["words"]), model
    ).collect() == [("words", 0, "und", 0.0)]


def test_language_accuracy_on_held_out_sample(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = queries.predicted_languages(spark, sample_dir).collect()
    correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert (
        len(rows) == len(labels)
        and len(correct) > 250
        and sum(correct) > 0.98 * len(correct)
    )


def test_scores_toxicity_of_edge_case_and_long_texts(spark):
    examples = [
        (n, generate_text("soft", 40, n) + " you grobnik" * (n % 4 == 0))
        for n in range(80)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(80)]
    documents = spark.createDataFrame(
        [*examples, examples[0], (None, "x"), (80, None)], "doc_id long, text string"
    )
    labels = spark.createDataFrame(
        [*label_rows, label_rows[0], (None, 1), (1, None), (80, 0), (99, 1)],
        "doc_id long, toxic int",
    )
    model = fit_toxicity(documents, labels)

    clean_text = generate_text("soft", 60_000)
    input_df = make_df_with_conflicting_columns(
        spark,
        [
            None,
            "",
            clean_text,
            "You GROBNIK!",
            "You GROBNIK!",
            clean_text + " you grobnik" * 1500,
        ],
    )
    scored = score_toxicity(input_df, model).orderBy("row").collect()
    assert [row.predicted for row in scored] == [0, 0, 0, 1, 1, 1]
    assert (
        0 < scored[0].score == scored[1].score < scored[3].score == scored[4].score <= 1
    )
    assert drop_toxic(input_df, model).drop("text").collect() == [
        ("mine", 0),
        ("mine", 1),
        ("mine", 2),
    ]
    assert score_toxicity(input_df.limit(0), model).collect() == []


def test_predicts_non_toxic_without_training_labels(spark):
    empty_df = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert (
        score_toxicity(
            make_df_with_conflicting_columns(spark, ["words"]),
            fit_toxicity(empty_df, empty_df),
        )
        .first()
        .predicted
        == 0
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_sample(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_dir, "labels")
    }
    rows = [
        row
        for row in queries.toxicity_scores(spark, sample_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    toxic_preds, clean_preds = (
        [row.predicted for row in rows if labels[row.doc_id] == label]
        for label in (1, 0)
    )
    assert sum(toxic_preds) >= 0.8 * len(toxic_preds) > 0 and sum(
        clean_preds
    ) <= 0.03 * len(clean_preds)


def test_sampling_caps_class_size_and_keeps_all_rare_class_rows(spark):
    df = (
        spark.range(5000)
        .selectExpr("id", "if(id < 3, 'rare', 'common') AS label")
        .withColumn("draw", uniform("id"))
    )
    sample = sample_classes(df, class_sizes(df), 100)
    assert dict(sample.groupBy("label").count().collect()) == {"rare": 3, "common": 100}
