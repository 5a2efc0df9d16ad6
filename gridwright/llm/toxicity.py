"""Toxicity scoring with a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning (2012). Each feature is a hashed n-gram of a lowercased word padded with a space on either
side. Its value is the log count, normalized by text length. Spark aggregates the feature values per class, and then
the gradients of a logistic regression that learns a coefficient for each n-gram's ratio.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count_if, xxhash64

from gridwright.llm.batches import iter_bytes, slice_by_bytes
from gridwright.llm.training import balanced_sample, minimize
from gridwright.plans.checkpoints import materialize_counted, materialize_measured

SHORTEST, LONGEST = 3, 10
HASH_BITS = 22
PASSAGE_CHARS = 4096
THRESHOLD = 0.5

_HASH_MULTIPLIER = 0x9E3779B1
_SPACE = 0x20
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
)
# Training quantizes feature values to multiples of this step, so they fit in a byte and sums are order-independent.
_FEATURE_QUANTIZATION_STEP = 1 / 24
# Losses and errors are likewise quantized to multiples of this step.
_ERROR_QUANTIZATION_STEP = 2.0**-22
_SMOOTHING, _PENALTY = 0.5, 0.5
# N-grams whose values sum to more than this take smaller steps, which speeds up the fit without changing the optimum.
_COMMON_NGRAM_THRESHOLD = 50
# Each task returns a sum for every n-gram, so more tasks would cost more than they save.
_MAX_TASKS = 16
# Sums are transferred, aggregated and converted to ratios in blocks of this size to keep temporary arrays small.
_BLOCK_SIZE = 1 << 16
# N-grams use many times the memory of their text, so limit how much text is packed at once.
_CHUNK_BYTES = 1 << 18

# A training example: its label, distinct n-gram hashes, and quantized feature values.
_Row = tuple[int, np.ndarray, np.ndarray]


class ToxicityModel(NamedTuple):
    """A sparse linear model: the n-gram hashes with nonzero weight, their log-odds weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train(docs: DataFrame, labels: DataFrame, max_docs: int = 16_000) -> ToxicityModel:
    """Train on the full text of the ``docs`` (doc_id, text) labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Samples at most ``max_docs`` labelled documents, up to half from each class. All of their n-grams are candidate
    features, and only per-n-gram sums are collected to the driver. Rows with a null label, ID or text are ignored.
    Identical texts are deduplicated and labelled toxic if any copy is. With only one class, the model predicts the
    smoothed class prior for every text. With no examples, it predicts a score below the threshold.
    """
    sample_df = balanced_sample(
        labels.selectExpr("doc_id", "int(toxic) label").filter("label IN (0, 1)"),
        max_docs,
    )
    examples_df, counts = materialize_measured(
        docs.select("doc_id", col("text").cast("string"))
        .filter("text IS NOT NULL")
        .join(broadcast(sample_df), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label")),
        toxic=count_if(col("label") == 1),
        clean=count_if(col("label") == 0),
    )
    prior = float(np.log((counts["toxic"] + _SMOOTHING) / (counts["clean"] + 1)))
    if not (counts["toxic"] and counts["clean"]):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), prior)
    # Sampling limits the number of IDs, but a duplicated ID can join to many texts.
    if counts["toxic"] + counts["clean"] > max_docs:
        hashes_df = (
            examples_df.select(xxhash64("text").alias("draw"))
            .orderBy("draw")
            .limit(max_docs)
        )
        examples_df = examples_df.filter(
            xxhash64("text") <= hashes_df.agg(F.max("draw")).first()[0]
        )
    return _fit(_SparseFeatureStore(examples_df), prior)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a toxicity score from 0 to 1: the maximum over the full text and each of its passages.

    Scoring passages stops a long text from diluting toxic content. Null is treated as empty and has no features.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _FeatureCounter(model.features)
        for texts in batches:
            logits = [
                max(values @ model.weights for values in counter.values(doc))
                for doc in iter_bytes(texts)
            ]
            yield pa.array(_sigmoid(np.array(logits) + model.bias))

    return arrow_udf(score_batches, "double")(text)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, score and ``predicted`` (1 at or above the threshold) for each row of ``docs``.

    Null IDs and duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    scored_df = docs.select("doc_id", toxicity("text", model).alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns. Does not shuffle."""
    return docs.filter(toxicity("text", model) < THRESHOLD)


class _SparseFeatureStore:
    """N-gram features for each example, materialized once to shared storage and aggregated on the executors."""

    def __init__(self, examples_df: DataFrame):
        self.context = examples_df.sparkSession.sparkContext
        partitioned_df = examples_df.repartition(
            min(self.context.defaultParallelism, _MAX_TASKS)
        )
        self._rows, self._count = materialize_counted(
            partitioned_df.mapInArrow(_pack_rows, "label int, entries binary")
        )

    def __len__(self) -> int:
        return self._count

    def total(
        self, aggregate_partition: Callable[[Iterable[_Row]], np.ndarray], size: int
    ) -> np.ndarray:
        """Apply ``aggregate_partition`` to each partition and sum the resulting int64 arrays of length ``size``."""

        def aggregate_and_compress(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = aggregate_partition(_unpack_rows(batches))
            starts = list(range(0, size, _BLOCK_SIZE))
            blocks = [
                pa.compress(sums[start : start + _BLOCK_SIZE], "zstd", asbytes=True)
                for start in starts
            ]
            yield pa.record_batch({"start": starts, "sums": blocks})

        partial_sums = self._rows.mapInArrow(
            aggregate_and_compress, "start bigint, sums binary"
        ).toArrow()
        total = np.zeros(size, np.int64)
        for start, sums in zip(partial_sums["start"].to_pylist(), partial_sums["sums"]):
            block = total[start : start + _BLOCK_SIZE]
            block += np.frombuffer(
                pa.decompress(sums.as_buffer(), block.nbytes, "zstd", asbytes=True),
                np.int64,
            )
        return total


def _fit(rows: _SparseFeatureStore, prior: float) -> ToxicityModel:
    """Fit logistic regression on ratio-scaled features. Coefficients are non-negative and L1-penalized for sparsity."""
    features, scales, step_scales = _compute_feature_scales(rows)
    features_bc = rows.context.broadcast(features)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean loss and gradient. ``params`` holds the coefficients in step-scale units, then the bias."""
        nonzero = np.flatnonzero(params[:-1])
        model_bc = rows.context.broadcast(build_model(params, nonzero))
        sums = (
            rows.total(
                partial(_gradient_sums, model=model_bc, features=features_bc),
                len(params) + 1,
            )
            * _ERROR_QUANTIZATION_STEP
        )
        model_bc.destroy()
        coef_gradient = sums[:-2]
        coef_gradient *= _FEATURE_QUANTIZATION_STEP
        coef_gradient *= scales
        coef_gradient += _PENALTY * step_scales
        sums[-1] += _PENALTY * (params[nonzero] * step_scales[nonzero]).sum()
        sums /= len(rows)
        return sums[-1], sums[:-1]

    def build_model(params: np.ndarray, nonzero: np.ndarray) -> ToxicityModel:
        return ToxicityModel(
            features[nonzero].astype(np.int64),
            params[nonzero] * scales[nonzero],
            float(params[-1]),
        )

    initial_params = np.zeros(len(features) + 1)
    lower_bounds = np.zeros(len(features) + 1, np.float32)
    initial_params[-1], lower_bounds[-1] = prior, -np.inf
    best_params = minimize(objective, initial_params, lower_bounds)
    features_bc.destroy()
    return build_model(best_params, np.flatnonzero(best_params[:-1]))


def _compute_feature_scales(
    rows: _SparseFeatureStore,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate n-gram hashes, their log-count ratios times their step scales, and the step scales.

    Errors never exceed 1, so a coefficient's negative loss gradient is at most the n-gram's absolute ratio times its
    total value in the class it indicates. If the L1 penalty exceeds that bound, the coefficient stays 0 at every
    step and the n-gram can be excluded from the fit.
    """
    sums = rows.total(_sum_features_by_class, 2 << HASH_BITS).reshape(2, -1)
    blocks = []
    clean_total, toxic_total = np.maximum(sums.sum(axis=1), 1)
    for start in range(0, 1 << HASH_BITS, _BLOCK_SIZE):
        features = start + np.flatnonzero(
            sums[:, start : start + _BLOCK_SIZE].any(axis=0)
        ).astype(np.int32)
        clean, toxic = sums[:, features] * _FEATURE_QUANTIZATION_STEP
        ratios = np.log(
            (toxic + _SMOOTHING) / (clean + _SMOOTHING) * (clean_total / toxic_total)
        )
        step_scales = (1 + (clean + toxic) / _COMMON_NGRAM_THRESHOLD) ** -0.5
        is_candidate = _can_earn_trust(ratios, clean, toxic)
        blocks.append(
            (
                features[is_candidate],
                (step_scales * ratios)[is_candidate],
                step_scales[is_candidate],
            )
        )
    return tuple(map(np.concatenate, zip(*blocks)))


def _can_earn_trust(
    ratios: np.ndarray, clean: np.ndarray, toxic: np.ndarray
) -> np.ndarray:
    """Return a mask of the features whose gradient bound reaches the L1 penalty, within a rounding tolerance."""
    return np.maximum(ratios * toxic, -ratios * clean) > _PENALTY * (1 - 1e-9)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _normalize_counts(counts: np.ndarray, n_chars: int) -> np.ndarray:
    return np.log2(1 + counts, dtype=np.float32) / (1 + n_chars / 1000) ** 0.5


def _iter_passage_ngrams(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the length and n-gram hashes of each passage, splitting at a space where possible."""
    normalized = (
        f" {text.translate(_PUNCTUATION_TO_SPACE).decode(errors='replace').lower()} "
    )
    start = 0
    while start < len(normalized) - 1:
        last_space = normalized.rfind(" ", start + 1, start + PASSAGE_CHARS + 1)
        stop = last_space if last_space > 0 else start + PASSAGE_CHARS
        yield stop - start, _hash_ngrams(
            np.frombuffer(normalized[start : stop + 1].encode("utf-32-le"), np.uint32)
        )
        start = stop


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Hash the character n-grams that have no interior spaces."""
    in_word, ngram_hashes = code_points != _SPACE, []
    hashes = (code_points[:-1] * _HASH_MULTIPLIER ^ code_points[1:]) * _HASH_MULTIPLIER
    is_valid = in_word[1:]
    for length in range(3, LONGEST + 1):
        hashes = (hashes[:-1] ^ code_points[length - 1 :]) * _HASH_MULTIPLIER
        is_valid = is_valid[:-1] & in_word[length - 2 : -1]
        if length >= SHORTEST:
            ngram_hashes.append(hashes.take(is_valid.nonzero()[0]))
    return np.concatenate(ngram_hashes) >> (32 - HASH_BITS)


class _FeatureCounter:
    def __init__(self, features: np.ndarray):
        self._count = len(features)
        self._places = np.full(
            1 << HASH_BITS, self._count, np.min_scalar_type(self._count)
        )
        self._places[features] = np.arange(self._count)

    def values(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield a feature vector for each passage (long texts only), then one for the full text.

        Passages are normalized as if they were ``PASSAGE_CHARS`` long.
        """
        total_counts = np.zeros(self._count, np.int64)
        n_chars = 0
        for length, hashes in _iter_passage_ngrams(text):
            indices = self._places.take(hashes)
            counts = np.bincount(indices[indices < self._count], minlength=self._count)
            total_counts = total_counts + counts
            n_chars = n_chars + length
            if len(text) > PASSAGE_CHARS:
                yield _normalize_counts(counts, PASSAGE_CHARS)
        yield _normalize_counts(total_counts, n_chars)


def _pack_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each distinct n-gram of a text into four bytes: its hash, with the quantized value in the low byte."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], _CHUNK_BYTES)
    ):
        entries = []
        for text in iter_bytes(chunk["text"]):
            lengths, passage_hashes = zip(*_iter_passage_ngrams(text))
            hashes, counts = np.unique(
                np.concatenate(passage_hashes), return_counts=True
            )
            entries.append(
                (
                    hashes << 8
                    | np.rint(
                        _normalize_counts(counts, sum(lengths))
                        / _FEATURE_QUANTIZATION_STEP
                    ).astype(np.uint8)
                ).tobytes()
            )
        yield pa.record_batch(
            {"label": chunk["label"], "entries": pa.array(entries, pa.binary())}
        )


def _unpack_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[_Row]:
    for batch in batches:
        for label, packed in zip(
            batch["label"].to_pylist(), iter_bytes(batch["entries"])
        ):
            entries = np.frombuffer(packed, np.uint32).astype(np.int64)
            yield label, entries >> 8, entries & 0xFF


def _sum_features_by_class(rows: Iterable[_Row]) -> np.ndarray:
    """Sum the quantized values per hash, returning the clean class followed by the toxic class."""
    sums = np.zeros((2, 1 << HASH_BITS), np.int64)
    for label, hashes, quantized_values in rows:
        np.add.at(sums[label], hashes, quantized_values)
    return sums.ravel()


def _gradient_sums(
    rows: Iterable[_Row], model: Broadcast, features: Broadcast
) -> np.ndarray:
    """Return the quantized sum of error times value for each feature, followed by the total error and total loss."""
    weights = np.zeros(1 << HASH_BITS, np.float32)
    sums = np.zeros(1 << HASH_BITS, np.int64)
    weights[model.value.features] = model.value.weights * _FEATURE_QUANTIZATION_STEP
    bias = model.value.bias
    total_error = 0
    total_loss = 0
    for label, hashes, quantized_values in rows:
        logit = (weights.take(hashes) * quantized_values).sum() + bias
        error = round((_sigmoid(logit) - label) / _ERROR_QUANTIZATION_STEP)
        np.add.at(sums, hashes, error * quantized_values)
        total_error += error
        total_loss += round(
            np.logaddexp(0, -logit if label else logit) / _ERROR_QUANTIZATION_STEP
        )
    return np.append(sums.take(features.value), [total_error, total_loss])
