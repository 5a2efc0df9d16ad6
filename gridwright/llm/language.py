"""Language identification with a small byte-level convolutional network (based on Kim, 2014).

Each text is split into fixed-length windows. Filters of several widths are convolved over each window's one-hot
encoded bytes, followed by max pooling and a softmax layer that predicts the language. The logits are averaged
across a text's windows, weighted by byte count.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from gridwright.llm.batches import iter_bytes, slice_by_bytes
from gridwright.llm.training import Adam, balanced_sample

UNDETERMINED = "und"
WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 4)

_LETTER = r"\p{L}"
_WINDOWS_PER_BATCH = 2048
_SLICE_BYTES = 1 << 21
_TRAINING_BATCH, _RATE = 128, 0.03


class LanguageModel(NamedTuple):
    """Classifier parameters. ``filters`` holds one array per width, indexed by (kernel position, byte, filter)."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    biases: np.ndarray


def train(
    docs: DataFrame,
    max_docs: int = 20_000,
    windows_per_doc: int = 8,
    n_filters: int = 16,
    steps: int = 500,
) -> LanguageModel:
    """Train a classifier on ``doc_id``, ``text`` and ``lang``, ignoring rows with nulls or empty text.

    Samples up to ``max_docs`` documents with an equal quota per language, and ``windows_per_doc`` windows at
    pseudorandom offsets in each. Only these windows are collected to the driver. The model has ``n_filters``
    filters per width. A model trained on no examples classifies every text as undetermined.
    """
    n_offsets = f"greatest(length(bytes) - {WINDOW_BYTES - 1}, 1)"
    window_expr = f"substring(bytes, int(pmod(xxhash64(doc_id, n), {n_offsets})) + 1, {WINDOW_BYTES})"
    sampled_docs = balanced_sample(
        docs.selectExpr("doc_id", "string(lang) label"), max_docs
    )
    examples = (
        docs.selectExpr("doc_id", "string(lang) label", "binary(string(text)) bytes")
        .join(broadcast(sampled_docs), ["doc_id", "label"], "left_semi")
        .filter("length(bytes) > 0")
        .selectExpr(
            "label",
            f"explode(transform(sequence(1, {windows_per_doc}), n -> {window_expr})) window",
        )
        .distinct()
        .orderBy(xxhash64("window"), "window", "label")
        .limit(max_docs * windows_per_doc)
        .toArrow()
    )
    languages, labels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(0)
    model = LanguageModel(
        languages.tolist(),
        [
            rng.normal(0, 0.1, (width, 256, n_filters)).astype(np.float32)
            for width in FILTER_WIDTHS
        ],
        rng.normal(0, 0.1, (len(FILTER_WIDTHS) * n_filters, len(languages))),
        np.zeros(len(languages)),
    )
    if len(languages) > 1:
        _fit(model, _as_windows(examples["window"].to_pylist()), labels, steps, rng)
    return model


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the predicted language ``lang_pred`` and its probability ``score``, using the full text.

    Null texts and texts with no letters return ``und`` with a score of 0. Ties are broken alphabetically.
    """

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network = _Network(model)
        has_letter = regex.compile(_LETTER).search
        labels = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            label_ids = np.full(len(batch), -1)
            scores = np.zeros(len(batch))
            for row_slice in (
                slice_by_bytes(batch, _SLICE_BYTES) if model.languages else ()
            ):
                texts = dict(enumerate(iter_bytes(batch[row_slice]), row_slice.start))
                valid_rows = [
                    row
                    for row, value in texts.items()
                    if has_letter(value.decode(errors="replace"))
                ]
                probs = network.probabilities([texts[row] for row in valid_rows])
                label_ids[valid_rows], scores[valid_rows] = probs.argmax(
                    axis=1
                ), probs.max(axis=1)
            yield pa.StructArray.from_arrays(
                [pa.array(labels[label_ids], pa.string()), scores],
                ["lang_pred", "score"],
            )

    return arrow_udf(identify, "struct<lang_pred:string, score:double>")(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred and score (see ``predict_language``) for each row of ``docs``.

    Null IDs and duplicate rows are preserved, other columns are ignored, and empty input produces no rows.
    """
    return docs.select("doc_id", predict_language("text", model).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` with at least ``min_score``, preserving all columns.

    ``languages`` defaults to all of the model's languages; if it has none, only texts with no letters are dropped.
    """
    if not model.languages and languages is None:
        return docs.filter(col("text").rlike(_LETTER))
    prediction = predict_language("text", model)
    allowed_languages = model.languages if languages is None else languages
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _as_windows(texts: list[bytes]) -> np.ndarray:
    """Split texts into windows, one per column. Lowercase ASCII letters and pad each text's last window with spaces."""
    padded = b"".join(
        text + b" " * (-len(text) % WINDOW_BYTES) for text in texts
    ).lower()
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES).T


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit(
    model: LanguageModel,
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
):
    """Fit the model in place, randomly truncating about half of the windows so it also learns from short texts."""
    optimizer = Adam([*model.filters, model.weights, model.biases], _RATE, steps)
    for batch in rng.integers(len(labels), size=(steps, _TRAINING_BATCH)):
        mask = np.arange(WINDOW_BYTES)[:, None] < rng.integers(
            WINDOW_BYTES // 8, 2 * WINDOW_BYTES, len(batch)
        )
        optimizer.step(
            compute_gradients(
                model,
                np.where(mask, windows[:, batch], 0x20).astype(np.intp),
                labels[batch],
            )
        )


def compute_gradients(
    model: LanguageModel, windows: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return mean cross-entropy gradients for the filters, weights and biases. Only max activations backpropagate."""
    max_positions = []
    pooled = []
    example_indices = np.arange(len(labels))
    for kernel in model.filters:
        n_positions = WINDOW_BYTES - len(kernel) + 1
        activations = sum(
            tap.take(windows[offset : offset + n_positions], axis=0)
            for offset, tap in enumerate(kernel)
        )
        max_positions.append(activations.argmax(axis=0))
        pooled.append(activations.max(axis=0))
    hidden = np.maximum(np.hstack(pooled), 0)
    logit_grads = _softmax(hidden @ model.weights + model.biases)
    logit_grads[example_indices, labels] -= 1
    logit_grads /= len(labels)
    filter_grads = [np.zeros_like(kernel) for kernel in model.filters]
    pooled_grads = np.hsplit(
        logit_grads @ model.weights.T * (hidden > 0), len(max_positions)
    )
    for kernel_grad, max_pos, pooled_grad in zip(
        filter_grads, max_positions, pooled_grads
    ):
        for offset, tap_grad in enumerate(kernel_grad):
            flat_indices = windows[
                max_pos + offset, example_indices[:, None]
            ] * tap_grad.shape[1] + np.arange(tap_grad.shape[1])
            tap_grad.flat = np.bincount(
                flat_indices.ravel(), pooled_grad.ravel(), tap_grad.size
            )
    return [*filter_grads, hidden.T @ logit_grads, logit_grads.sum(axis=0)]


class _Network:
    """Inference-only network. Byte-pair lookup tables evaluate two adjacent kernel positions at once."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._tables = [
            [
                (
                    (kernel[i][:, None] + kernel[i + 1]).reshape(1 << 16, -1)
                    if i + 1 < len(kernel)
                    else kernel[i]
                )
                for i in range(0, len(kernel), 2)
            ]
            for kernel in model.filters
        ]

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return probabilities with shape (n_texts, n_languages). Each text must be non-empty."""
        lengths = np.array([len(text) for text in texts], np.int64)
        n_windows = -(-lengths // WINDOW_BYTES)
        windows = _as_windows(texts)
        n_bytes = np.full(n_windows.sum(), WINDOW_BYTES)
        n_bytes[n_windows.cumsum() - 1] -= -lengths % WINDOW_BYTES
        logits = np.empty((len(n_bytes), len(self._model.languages)))
        for start in range(0, len(n_bytes), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            logits[batch] = (
                self._pool(windows[:, batch]) @ self._model.weights + self._model.biases
            )
        return _softmax(
            np.add.reduceat(logits * n_bytes[:, None], n_windows.cumsum() - n_windows)
            / lengths[:, None]
        )

    def _pool(self, windows: np.ndarray) -> np.ndarray:
        byte_values = np.ascontiguousarray(windows, np.intp)
        keys_by_table_size = {
            1 << 8: byte_values,
            1 << 16: byte_values[:-1] << 8 | byte_values[1:],
        }
        pooled = []
        for kernel, (first_table, *other_tables) in zip(
            self._model.filters, self._tables
        ):
            max_activation = np.zeros((windows.shape[1], kernel.shape[2]), np.float32)
            for pos in range(WINDOW_BYTES - len(kernel) + 1):
                activation = first_table.take(
                    keys_by_table_size[len(first_table)][pos], axis=0
                )
                for i, table in enumerate(other_tables, 1):
                    activation += table.take(
                        keys_by_table_size[len(table)][pos + 2 * i], axis=0
                    )
                np.maximum(max_activation, activation, out=max_activation)
            pooled.append(max_activation)
        return np.hstack(pooled)
