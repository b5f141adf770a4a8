"""Toxicity scoring with a linear classifier over character n-grams.

Features are scaled by naive Bayes log-count ratios before a logistic regression is fitted (Wang and Manning,
ACL 2012), so the most discriminative n-grams are regularised least. Counts are normalised by length (Rennie
et al., ICML 2003) to keep a few very long texts from dominating the ratios.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, greatest, lit, log

from chargelens.distributed.workspace import materialize, materialize_with_metrics
from chargelens.llm.arrays import byte_slices, lengths_to_offsets
from chargelens.llm.frames import class_sizes, sample_classes, spread, uniform

SHORTEST_NGRAM, LONGEST_NGRAM = 4, 7
_IS_ASCII_SEPARATOR = np.array(
    [not chr(code_point).isalnum() for code_point in range(128)] + [False]
)
_BUCKET_BITS = 20
_CHUNK_CHARS = 1 << 17
_MAX_TRAINING_TASKS = 64
# Counts are divided by the text length plus this many characters, so no single n-gram dominates a very short text.
_LENGTH_PRIOR = 500
# Effective length, in characters, of a long text in the naive Bayes counts.
_NOMINAL_CHARS = 2000
# Benign words should not offset toxic ones, so only n-grams with a log-count ratio above this are features.
_MIN_RATIO = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """The hash buckets of the selected n-grams, their weights premultiplied by the log-count ratios, and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, text: Column) -> Column:
        """Return the probability that each text, scored in full, is toxic."""

        @arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            margins = [
                np.bincount(rows, values * self.weights[features], n_texts)
                for n_texts, rows, features, values in _feature_values(
                    texts, self.buckets
                )
            ]
            return pa.array(_sigmoid(np.concatenate(margins) + self.bias))

        return predict_toxicity(text)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    examples_per_class: int = 5000,
    max_features: int = 4096,
    min_evidence: float = 15.0,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Train a classifier on the documents whose ``key`` has a ``label`` of 1 (toxic) or 0 in ``labels``.

    Training uses the full texts of at most ``examples_per_class`` keys per class, sampled by hash. Only those
    keys are broadcast, so the corpus is never shuffled. The model keeps the top ``max_features`` n-grams that
    indicate toxicity, ranked by G statistic, which must be at least ``min_evidence``.

    Null keys and other labels are ignored, and null text is treated as empty. Duplicate keys use the minimum
    text; a key with both labels is an example of both classes. If either class is missing, the model is constant:
    every text scores near 1 if there are only toxic examples, and near 0 otherwise.
    """
    valid = labels.select(
        col(key).alias("key"),
        col(label).cast("int").alias("label"),
        uniform(key).alias("draw"),
    )
    valid = valid.filter(col("key").isNotNull() & col("label").isin(0, 1))
    class_counts = class_sizes(valid)
    sampled_labels = broadcast(sample_classes(valid, class_counts, examples_per_class))
    joined = documents.select(col(key).alias("key"), col(text).alias("text")).join(
        sampled_labels, "key"
    )
    n_partitions = min(
        documents.sparkSession.sparkContext.defaultParallelism, _MAX_TRAINING_TASKS
    )
    examples = materialize(
        joined.groupBy("key", "label")
        .agg(F.min("text").alias("text"))
        .repartition(n_partitions)
    )

    buckets, ratios = _log_count_ratios(
        examples.coalesce(n_partitions), max_features, min_evidence
    )
    vectors = examples.select(
        "key", "label", _sparse_vector(col("text"), buckets).alias("vector")
    )
    table = vectors.toArrow().sort_by([("key", "ascending"), ("label", "ascending")])
    targets = table["label"].to_numpy()
    if len(set(targets)) < 2:
        return ToxicityModel(buckets[:0], ratios[:0], 20.0 if targets.any() else -20.0)
    weights = _fit_logistic_regression(
        table["vector"].combine_chunks(), ratios, targets, penalty
    )
    # Larger classes were downsampled more heavily, so correct the bias to restore the original class prior.
    prior_correction = np.log(targets.sum() / class_counts[1]) - np.log(
        (1 - targets).sum() / class_counts[0]
    )
    return ToxicityModel(
        buckets, weights[:-1] * ratios, float(weights[-1] - prior_correction)
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """Add the columns ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Each row is scored independently on its full text, without truncation. Null and empty texts score the same as
    a text with no known n-grams. Existing columns with these names are overwritten.
    """
    scored = spread(documents).withColumn("score", model.probability(col(text)))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would classify as toxic, leaving the rest unchanged."""
    return spread(documents).filter(model.probability(col(text)) < threshold)


def _log_count_ratios(
    examples: DataFrame, max_features: int, min_evidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets most significantly overrepresented in toxic texts and their naive Bayes log-count ratios."""
    partial = examples.select("label", "text").mapInArrow(
        _count_ngrams, "bucket int, clean double, toxic double"
    )
    aggregated = partial.groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    counts, totals = materialize_with_metrics(
        aggregated, F.sum("clean"), F.sum("toxic")
    )
    if not all(totals):
        return np.zeros(0, np.int32), np.zeros(0)

    priors = {"clean": totals[0] / sum(totals), "toxic": totals[1] / sum(totals)}
    total = col("clean") + col("toxic")
    g_terms = [
        col(name) * log(greatest(name, lit(1e-9)) / (total * prior))
        for name, prior in priors.items()
    ]
    clean_rate, toxic_rate = [col(name) / prior + 2 for name, prior in priors.items()]
    scored = counts.select(
        "bucket",
        (2 * sum(g_terms)).alias("g"),
        log(toxic_rate / clean_rate).alias("ratio"),
    )
    significant = scored.filter(
        (col("g") >= min_evidence) & (col("ratio") > _MIN_RATIO)
    )
    top_features = (
        significant.orderBy(desc("g"), "bucket").limit(max_features).toArrow()
    )
    return top_features["bucket"].to_numpy(), top_features["ratio"].to_numpy()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield length-normalised n-gram counts per bucket for this partition's clean and toxic texts."""
    counts = np.zeros(2 << _BUCKET_BITS)
    for batch in batches:
        labels = batch["label"].to_numpy()
        lengths = pc.utf8_length(batch["text"]).fill_null(0).to_numpy()
        # Round to multiples of a power of two so floating-point sums are exact and independent of partitioning.
        weights = np.round(_NOMINAL_CHARS / (lengths + _LENGTH_PRIOR) * 2**20) / 2**20
        for chunk in byte_slices(batch["text"], _CHUNK_CHARS):
            for rows, buckets in _hash_ngrams(batch["text"][chunk]):
                np.add.at(
                    counts,
                    labels[chunk][rows] << _BUCKET_BITS | buckets,
                    weights[chunk][rows],
                )
    clean, toxic = counts.reshape(2, -1)
    nonzero_buckets = np.flatnonzero(clean + toxic).astype(np.int32)
    yield pa.record_batch(
        {
            "bucket": nonzero_buckets,
            "clean": clean[nonzero_buckets],
            "toxic": toxic[nonzero_buckets],
        }
    )


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row, hash bucket) for every n-gram in bounded chunks, ignoring case and punctuation."""
    padded = [
        f" {(text or '').lower()}{' ' * LONGEST_NGRAM}" for text in texts.to_pylist()
    ]
    characters = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    characters = np.where(
        _IS_ASCII_SEPARATOR.take(characters, mode="clip"),
        np.uint32(ord(" ")),
        characters,
    )
    lengths = [len(text) for text in padded]
    rows = np.repeat(np.arange(len(padded)), lengths)
    is_valid_start = np.ones(len(rows), bool)
    is_valid_start[np.cumsum(lengths)[:, None] - np.arange(1, LONGEST_NGRAM + 2)] = (
        False
    )
    for start in range(0, len(rows) - LONGEST_NGRAM, _CHUNK_CHARS):
        stop = min(start + _CHUNK_CHARS, len(rows) - LONGEST_NGRAM)
        hashes = np.zeros(stop - start, np.uint32)
        ngram_rows = rows[start:stop][is_valid_start[start:stop]]
        for shift in range(LONGEST_NGRAM):
            hashes = (
                hashes ^ (hashes >> 15) ^ characters[start + shift : stop + shift]
            ) * np.uint32(0x9E3779B1)
            if shift + 1 >= SHORTEST_NGRAM:
                yield ngram_rows, hashes[is_valid_start[start:stop]] >> (
                    32 - _BUCKET_BITS
                )


def _feature_values(
    texts: pa.Array, buckets: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row count and a sparse matrix (row, feature, log-scaled frequency) for each chunk of texts."""
    bucket_to_feature = np.full(
        1 << _BUCKET_BITS, -1, np.min_scalar_type(-len(buckets) - 1)
    )
    bucket_to_feature[buckets] = np.arange(len(buckets))
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    for chunk in byte_slices(texts, _CHUNK_CHARS):
        packed_indices = []
        for rows, ngram_buckets in _hash_ngrams(texts[chunk]):
            features = bucket_to_feature.take(ngram_buckets)
            matches = np.flatnonzero(features >= 0)
            packed_indices.append(rows[matches] << _BUCKET_BITS | features[matches])
        unique_indices, counts = np.unique(
            np.concatenate(packed_indices), return_counts=True
        )
        rows, features = np.divmod(unique_indices, 1 << _BUCKET_BITS)
        values = np.log1p(
            counts * _LENGTH_PRIOR / (lengths[chunk][rows] + _LENGTH_PRIOR)
        )
        yield chunk.stop - chunk.start, rows, features, values


def _sparse_vector(text: Column, buckets: np.ndarray) -> Column:
    @arrow_udf("array<struct<feature int, value float>>")
    def extract_ngram_features(texts: pa.Array) -> pa.Array:
        vectors = []
        for n_texts, rows, features, values in _feature_values(texts, buckets):
            entries = pa.record_batch(
                {
                    "feature": features.astype(np.int32),
                    "value": values.astype(np.float32),
                }
            )
            offsets = lengths_to_offsets(np.bincount(rows, minlength=n_texts))
            vectors.append(pa.ListArray.from_arrays(offsets, entries.to_struct_array()))
        return pa.concat_arrays(vectors)

    return extract_ngram_features(text)


def _fit_logistic_regression(
    vectors: pa.ListArray, ratios: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression on ratio-scaled features. Return the weights followed by the bias."""
    rows = vectors.value_parent_indices().to_numpy()
    entries = vectors.flatten()
    features = entries.field("feature").to_numpy()
    values = entries.field("value").to_numpy() * ratios[features]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        margins = (
            np.bincount(rows, values * weights[features], len(targets)) + params[-1]
        )
        errors = _sigmoid(margins) - targets
        loss = (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + penalty / 2 * weights @ weights
        weight_gradient = (
            np.bincount(features, values * errors[rows], len(weights))
            + penalty * weights
        )
        return loss, np.append(weight_gradient, errors.sum())

    return _minimize_lbfgs(objective, np.zeros(len(ratios) + 1))


def _minimize_lbfgs(
    objective: Callable, params: np.ndarray, max_iter: int = 60, history_size: int = 8
) -> np.ndarray:
    """Minimise a convex objective that returns (value, gradient), using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(params), []
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
        for step, grad_delta in history:
            direction = (
                direction
                + (alphas.pop() - grad_delta @ direction / (step @ grad_delta)) * step
            )
        if -gradient @ direction < 1e-6:
            break
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        history = [*history, (direction, trial[1] - gradient)][-history_size:]
        params, (loss, gradient) = params + direction, trial
    return params


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
