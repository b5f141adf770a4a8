"""Language identification using a small byte-level convolutional network (based on Kim, EMNLP 2014).

Each window of bytes is embedded, convolved with filters of several widths, max-pooled and classified by a softmax
layer. A text's language probabilities are the length-weighted average over its windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, length, lit, substring, when

from chargelens.llm.arrays import lengths_to_offsets, segment_positions, to_bytes
from chargelens.llm.frames import (
    class_sizes,
    pack_columns,
    sample_classes,
    spread,
    uniform,
    unpack_columns,
)

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4)

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_EMBEDDING_SIZE = 8
# Pad short windows with a byte that never occurs in UTF-8.
_PADDING = 0xFF
_BATCH_WINDOWS = 32
_EXCERPT_CHARS = 1024


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and network parameters. Narrow filters are padded with trailing zeros to the maximum width."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and its probability ``score``, or ``und`` and 0 for text without letters."""
        labels = pa.array([UNDETERMINED, *self.languages])

        @arrow_udf("struct<lang_pred string, score double>")
        def predict_udf(texts: pa.Array) -> pa.Array:
            probs = np.zeros((len(texts), len(labels)))
            if self.languages:
                probs[:, 1:] = self._text_probabilities(texts)
            predictions = {
                "lang_pred": labels.take(probs.argmax(axis=1)),
                "score": probs.max(axis=1).round(5),
            }
            return pa.record_batch(predictions).to_struct_array()

        return predict_udf(when(_has_letter(text), text))

    def _text_probabilities(self, texts: pa.Array) -> np.ndarray:
        data, offsets = to_bytes(texts)
        n_windows = -(-np.diff(offsets) // WINDOW_BYTES)
        rows = np.repeat(np.arange(len(texts)), n_windows)
        starts = offsets[rows] + segment_positions(n_windows) * WINDOW_BYTES
        lengths = np.minimum(offsets[rows + 1] - starts, WINDOW_BYTES)
        weighted_probs = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(rows), _BATCH_WINDOWS):
            batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
            feature_maps = self.convolve(
                _extract_windows(data, starts[batch], lengths[batch])
            )
            np.add.at(
                weighted_probs,
                rows[batch],
                self.classify(feature_maps.max(axis=0))[1] * lengths[batch, None],
            )
        return weighted_probs / np.maximum(
            weighted_probs.sum(axis=1, keepdims=True), 1e-9
        )

    def convolve(self, windows: np.ndarray) -> np.ndarray:
        """Compute feature maps of shape (position, window, filter) from bytes of shape (position, window, tap)."""
        embedded = self.embedding.take(windows, axis=0).reshape(
            -1, _MAX_FILTER_WIDTH * _EMBEDDING_SIZE
        )
        return (embedded @ self.filters).reshape(*windows.shape[:2], -1)

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ReLU activations and language probabilities for each window."""
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_language_model(
    documents: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    max_examples: int = 8192,
    filters_per_width: int = 16,
    steps: int = 1200,
    seed: int = 0,
) -> LanguageModel:
    """Train the network on rows that have a ``label`` and at least one letter in ``text``.

    Training uses at most ``max_examples`` distinct texts, sampled by hash and balanced across languages. Each text
    contributes a 1,024-character excerpt at a hash-derived offset. Duplicate rows count once. If there are no
    valid rows, the model has no languages and always predicts ``und``.
    """
    rows = documents.select(
        col(label).cast("string").alias("label"), col(text).alias("text")
    )
    class_counts = class_sizes(rows)
    n_offsets = greatest(length("text") - _EXCERPT_CHARS + 1, lit(1))
    excerpt = substring(
        "text",
        (uniform("text", seed=seed + 1) * n_offsets).cast("int") + 1,
        _EXCERPT_CHARS,
    )
    valid_rows = rows.filter(_has_letter(col("text")))
    excerpts = valid_rows.select(
        "label", uniform("text", seed=seed).alias("draw"), excerpt.alias("excerpt")
    )
    sample = sample_classes(
        excerpts, class_counts, max(1, max_examples // max(1, len(class_counts)))
    ).toArrow()
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    return _train(sample, filters_per_width, steps, np.random.default_rng(seed))


def identify_language(
    documents: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from the full text and no other column.

    Text that is null or has no letters gets ``und`` with score 0. Ties go to the first language alphabetically.
    The result has one row per input row, and existing columns with these names are replaced.
    """
    predicted = pack_columns(spread(documents), prediction=model.predict(col(text)))
    return unpack_columns(predicted.select("row", "prediction.*"), "lang_pred", "score")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    languages: tuple[str, ...] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all languages known to the model.
    """
    prediction = model.predict(col(text))
    allowed = list(model.languages if languages is None else languages)
    return spread(documents).filter(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return convolution input bytes of shape (position, window, tap), padding windows to a fixed length."""
    positions = np.arange(WINDOW_BYTES + _MAX_FILTER_WIDTH - 1)[:, None]
    padded = np.where(
        positions < lengths, data.take(starts + positions, mode="clip"), _PADDING
    )
    return sliding_window_view(padded.astype(np.intp), _MAX_FILTER_WIDTH, axis=0)


def _train(
    sample: pa.Table, filters_per_width: int, steps: int, rng: np.random.Generator
) -> LanguageModel:
    """Train with Adam on windows of random offset and length, sampling languages uniformly.

    Training uses double precision because it would amplify processor-specific single-precision rounding into
    different models. The trained parameters are cast to single precision for faster inference.
    """
    label_counts = sample["label"].combine_chunks().value_counts()
    languages = tuple(label_counts.field("values").to_pylist())
    counts = label_counts.field("counts").to_numpy()
    filter_mask = np.arange(_MAX_FILTER_WIDTH).repeat(_EMBEDDING_SIZE)[
        :, None
    ] < np.repeat(FILTER_WIDTHS, filters_per_width)
    parameters = [
        0.3 * rng.standard_normal((256, _EMBEDDING_SIZE), np.float32),
        0.3 * rng.standard_normal(filter_mask.shape, np.float32) * filter_mask,
        np.zeros(filter_mask.shape[1], np.float32),
        0.1 * rng.standard_normal((filter_mask.shape[1], len(languages)), np.float32),
        np.zeros(len(languages), np.float32),
    ]
    parameters = [param.astype(np.float64) for param in parameters]
    model = LanguageModel(languages, *parameters)
    if not languages:
        return model

    data, offsets = to_bytes(sample["excerpt"].combine_chunks())
    exp_avgs, exp_avg_sqs = [
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    ]
    for step in range(1, steps + 1):
        targets = rng.integers(len(languages), size=_BATCH_WINDOWS)
        rows = lengths_to_offsets(counts)[targets] + rng.integers(counts[targets])
        sizes = offsets[rows + 1] - offsets[rows]
        lengths = np.minimum(
            rng.integers(4, 2 * WINDOW_BYTES, len(rows)).clip(max=WINDOW_BYTES), sizes
        )
        windows = _extract_windows(
            data, offsets[rows] + rng.integers(sizes - lengths + 1), lengths
        )
        learning_rate = (
            0.02 * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, grad, exp_avg, exp_avg_sq in zip(
            parameters, _gradients(model, windows, targets), exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
        model.filters[~filter_mask] = 0
    return LanguageModel(languages, *[param.astype(np.float32) for param in parameters])


def _gradients(
    model: LanguageModel, windows: np.ndarray, targets: np.ndarray
) -> list[np.ndarray]:
    """Compute gradients of the mean cross-entropy loss, backpropagating only through each filter's argmax."""
    feature_maps = model.convolve(windows)
    batch_indices = np.arange(len(targets))
    features, grad_logits = model.classify(feature_maps.max(axis=0))
    grad_logits[batch_indices, targets] -= 1
    grad_logits /= len(targets)
    grad_pooled = (grad_logits @ model.output.T) * (features > 0)
    argmax_bytes = windows[feature_maps.argmax(axis=0), batch_indices[:, None]]
    grad_filters = np.einsum(
        "wft,wf->tf",
        model.embedding[argmax_bytes].reshape(*grad_pooled.shape, -1),
        grad_pooled,
    )
    flat_indices = argmax_bytes[..., None] * _EMBEDDING_SIZE + np.arange(
        _EMBEDDING_SIZE
    )
    grad_flat = np.bincount(
        flat_indices.ravel(),
        (grad_pooled[..., None] * model.filters.T).ravel(),
        model.embedding.size,
    )
    grad_embedding = grad_flat.reshape(model.embedding.shape)
    return [
        grad_embedding,
        grad_filters,
        grad_pooled.sum(axis=0),
        features.T @ grad_logits,
        grad_logits.sum(axis=0),
    ]
