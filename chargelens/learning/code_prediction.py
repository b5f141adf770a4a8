"""Predict a description's service from how other hospitals code identical or similar descriptions."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    desc,
    explode,
    lit,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from chargelens.distributed.groups import first_per_group, with_running_total
from chargelens.distributed.similarity import find_best_matches
from chargelens.distributed.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_if_large,
)
from chargelens.functions.text import tokenize_description
from chargelens.learning import NUM_FOLDS
from chargelens.operators.star import with_service_key

log = logging.getLogger(__name__)

_ITEM_KEYS = ["hospital_id", "description"]


class Predictions(NamedTuple):
    """Predicted rows, with the accuracy of the model and of an exact-match baseline on labelled items."""

    rows: DataFrame
    accuracy: float | None
    baseline_accuracy: float | None


def predict_billing_codes(
    charges: DataFrame, min_similarity: float = 0.5
) -> Predictions:
    """Predict a service key for each hospital and description, training only on hospitals in other folds.

    The model is a nearest-neighbour classifier over token sets. Abbreviations and typos in the training data are
    treated like any other token, so they are learned too. The prediction is null below ``min_similarity``.
    """
    items = materialize(_build_labelled_items(charges))
    label_counts = items.groupBy("fold", "description", "known_service_key").count()
    label_counts = materialize(
        label_counts.withColumn("words", tokenize_description("description"))
    )

    token_keys = ["fold", "words"]
    token_labels = materialize(
        _out_of_fold_votes(label_counts.filter(size("words") > 0), "words")
    )
    unseen = materialize_if_large(
        label_counts.select(*token_keys)
        .join(token_labels, token_keys, "anti")
        .distinct()
    )
    matches = find_best_matches(
        unseen, token_labels, min_similarity, within=["fold"]
    ).drop("similarity")
    predictions = token_labels.unionByName(matches).select(
        *token_keys, col("choice.key").alias("predicted_service_key")
    )

    def compute_accuracy(prediction_column: str) -> Column:
        is_correct = (
            col("known_service_key") == coalesce(prediction_column, lit(""))
        ).cast("int")
        return try_divide(
            F.sum(is_correct * col("count")),
            F.sum(when(is_correct.isNotNull(), col("count"))),
        )

    text_keys = ["fold", "description"]
    baseline = materialize_if_large(_out_of_fold_votes(label_counts, "description"))
    scored, accuracies = materialize_with_metrics(
        label_counts.join(materialize_if_large(predictions), token_keys, "left")
        .drop("words")
        .join(baseline, text_keys, "left"),
        compute_accuracy("predicted_service_key"),
        compute_accuracy("choice.key"),
    )
    log.info(
        "Held-back accuracy of predicted codes: %s, against a baseline of %s",
        *accuracies
    )
    result = items.join(
        materialize_if_large(
            scored.select(*text_keys, "predicted_service_key").distinct()
        ),
        text_keys,
    )
    return Predictions(
        result.select(
            *_ITEM_KEYS, "known_service_key", "fold", "predicted_service_key"
        ),
        *accuracies
    )


def _build_labelled_items(charges: DataFrame) -> DataFrame:
    """Label each item with its most frequent non-null service key, and assign hospitals to folds round-robin."""
    counts = with_service_key(charges).groupBy(*_ITEM_KEYS, "service_key").count()
    labels = first_per_group(
        counts, _ITEM_KEYS, [col("service_key").isNull(), desc("count"), "service_key"]
    )
    hospitals = materialize_if_large(charges.select("hospital_id").distinct())
    ranked = with_running_total(
        hospitals, [], [xxhash64("hospital_id"), "hospital_id"], lit(1), "seat"
    )
    folds = materialize_if_large(
        ranked.select(
            "hospital_id", (col("seat") % NUM_FOLDS).cast("int").alias("fold")
        )
    )
    return labels.select(
        *_ITEM_KEYS, col("service_key").alias("known_service_key")
    ).join(folds, "hospital_id")


def _out_of_fold_votes(label_counts: DataFrame, feature: str) -> DataFrame:
    """Return the top out-of-fold label per fold and ``feature`` value as ``choice``, which sorts most votes first."""
    other_folds = explode(array_remove(lit(list(range(NUM_FOLDS))), col("fold")))
    training = label_counts.select(
        other_folds.alias("fold"),
        feature,
        col("known_service_key").alias("key"),
        "count",
    ).dropna()
    votes = training.groupBy("fold", feature, "key").agg(
        (-F.sum("count")).alias("negated_votes")
    )
    return votes.groupBy("fold", feature).agg(
        F.min(struct("negated_votes", "key")).alias("choice")
    )
