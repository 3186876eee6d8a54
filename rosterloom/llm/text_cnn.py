"""A convolutional text classifier (Kim, 2014) on hashed word embeddings, in NumPy.

A word's embedding is the sum of two hashed rows of one table, so no vocabulary is needed and words
that collide in one row remain distinct. Filters of several widths are convolved over the full text,
followed by global max pooling and a logistic output layer. A single passage can therefore determine
the prediction for a long text.
"""

from itertools import pairwise

import numpy as np

from rosterloom.llm.arrays import PackedTexts, counts_to_offsets, expand_ranges
from rosterloom.llm.batches import slice_by_size

Weights = dict[str, np.ndarray]
TABLE_ROWS, DIMENSIONS = 1 << 20, 8
WIDTHS, FILTERS_PER_WIDTH = (1, 2, 3), 8

_REACH = max(WIDTHS)
# Filters are stored as rows of one matrix, with narrower filters zero-padded to the maximum width.
_FILTER_WIDTHS = np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None]
_IN_WIDTH = np.arange(_REACH * DIMENSIONS) < _FILTER_WIDTHS * DIMENSIONS
_WORDS_AT_ONCE = 1 << 13
_WORDS_PER_STEP = 1 << 13
_LEAST_STEPS = 600
_RATES = {
    "table": 0.02,
    "filters": 0.05,
    "filter_bias": 0.05,
    "output": 0.2,
    "output_bias": 0.2,
}
_PRIOR_DOCUMENTS = 20


def _embedding_indices(terms: PackedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the two embedding indices at each position and the offsets of the padded texts.

    Texts are padded with index 0, whose embedding stays zero, so that no filter spans two texts.
    """
    counts = np.diff(terms.offsets)
    offsets = counts_to_offsets(counts + _REACH)
    indices = np.zeros((2, offsets[-1] + _REACH - 1), np.int32)
    positions = expand_ranges(offsets[:-1] + _REACH - 1, counts)
    for index_row, hashes in zip(indices, terms.data.view(np.uint32).reshape(-1, 2).T):
        index_row[positions] = np.maximum(hashes % TABLE_ROWS, 1)
    return indices, offsets


def _embed(weights: Weights, indices: np.ndarray) -> np.ndarray:
    return weights["table"].take(indices[0], axis=0) + weights["table"].take(
        indices[1], axis=0
    )


def _convolve(weights: Weights, indices: np.ndarray) -> np.ndarray:
    """Compute one feature map per filter, over all positions where the widest filter fits."""
    embeddings = _embed(weights, indices).ravel()
    windows = np.lib.stride_tricks.sliding_window_view(embeddings, _REACH * DIMENSIONS)
    return weights["filters"] @ np.ascontiguousarray(windows[::DIMENSIONS]).T


def _apply_output_layer(
    weights: Weights, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ReLU features and predicted probability for each row of max-pooled values."""
    features = np.maximum(pooled + weights["filter_bias"], 0)
    logits = features.astype(np.float64) @ weights["output"] + weights["output_bias"]
    return features, np.exp(-np.logaddexp(0, -logits))


def predict(weights: Weights, terms: PackedTexts) -> np.ndarray:
    """Predict the probability of label 1 for each text, without truncation."""
    indices, offsets = _embedding_indices(terms)
    pooled = np.full((len(offsets) - 1, len(_IN_WIDTH)), -np.inf, np.float32)
    for start in range(0, offsets[-1], _WORDS_AT_ONCE):
        end = min(start + _WORDS_AT_ONCE, offsets[-1])
        text_slice = slice(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, end)
        )
        feature_maps = _convolve(weights, indices[:, start : end + _REACH - 1])
        chunk_max = np.maximum.reduceat(
            feature_maps, np.maximum(offsets[text_slice] - start, 0), axis=1
        )
        np.maximum(pooled[text_slice], chunk_max.T, out=pooled[text_slice])
    return _apply_output_layer(weights, pooled)[1]


def _init_weights(
    texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> Weights:
    """Initialize small random weights, seeding one embedding dimension from label statistics.

    That dimension holds each word's association with label 1. Max pooling propagates gradients only
    to the words it selects, so rare words would be slow to learn from a purely random start.
    Seeding with naive Bayes counts follows Li et al. (2017).
    """
    doc_counts = np.zeros((2, TABLE_ROWS), np.float32)
    for terms, label in zip(texts, labels):
        doc_counts[
            label, _embedding_indices(PackedTexts(terms, np.array([0, len(terms)])))[0]
        ] += 1
    prior = (doc_counts[1].sum() + 1) / (doc_counts.sum() + 2)
    association = (doc_counts[1] - prior * doc_counts.sum(axis=0)) / (
        doc_counts.sum(axis=0) + _PRIOR_DOCUMENTS
    )
    table = rng.standard_normal((TABLE_ROWS, DIMENSIONS), np.float32)
    table *= np.float32(0.01) * doc_counts.any(axis=0)[:, None]
    table[:, 0] = association / max(np.abs(association).max(), 1e-6)
    table[0] = 0
    filters = (rng.normal(0, 0.1, _IN_WIDTH.shape) * _IN_WIDTH).astype(np.float32)
    filters[:FILTERS_PER_WIDTH, 0] = 1
    output = np.where(np.arange(len(filters)) < FILTERS_PER_WIDTH, 1, 0.01)
    odds = (labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)
    return {
        "table": table,
        "filters": filters,
        "filter_bias": np.zeros(len(filters), np.float32),
        "output": output.astype(np.float32),
        "output_bias": np.log([odds], dtype=np.float32),
    }


def compute_gradients(
    weights: Weights, terms: PackedTexts, labels: np.ndarray
) -> tuple[np.ndarray, Weights]:
    """Return the embedding rows that affect the mean log loss, and the gradients of that loss.

    The ``table`` gradient covers only those rows; all other gradients are dense.
    """
    indices, offsets = _embedding_indices(terms)
    feature_maps = _convolve(weights, indices)
    max_positions = np.array(
        [
            start + feature_maps[:, start:end].argmax(axis=1)
            for start, end in pairwise(offsets)
        ]
    )
    features, scores = _apply_output_layer(
        weights, feature_maps[np.arange(len(feature_maps)), max_positions]
    )
    grad_logits = (scores - labels) / len(labels)
    grad_pooled = grad_logits[:, None] * weights["output"] * (features > 0)

    window_indices = indices[:, max_positions[..., None] + np.arange(_REACH)]
    windows = _embed(weights, window_indices).reshape(*max_positions.shape, -1)
    grad_embeddings = (grad_pooled[..., None] * weights["filters"]).reshape(
        -1, DIMENSIONS
    )
    active_rows, inverse = np.unique(window_indices.ravel(), return_inverse=True)
    grad_table = np.column_stack(
        [np.bincount(inverse, np.tile(grad, 2)) for grad in grad_embeddings.T]
    )
    return active_rows[active_rows > 0], {
        "table": grad_table[active_rows > 0],
        "filters": np.einsum("tf,tfw->fw", grad_pooled, windows) * _IN_WIDTH,
        "filter_bias": grad_pooled.sum(axis=0),
        "output": grad_logits @ features,
        "output_bias": grad_logits.sum(keepdims=True),
    }


def train(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 3) -> Weights:
    """Fit the weights to arrays of term hashes with AdaGrad. Training is deterministic.

    Small samples are trained for more than ``epochs`` epochs to allow enough steps to converge.
    """
    rng = np.random.default_rng(0)
    weights = _init_weights(texts, labels, rng)
    accumulators = {
        name: np.full(len(values), 0.01, np.float32) for name, values in weights.items()
    }
    sizes = np.array([len(terms) for terms in texts], np.int64)
    epoch = steps = 0
    while texts and (epoch < epochs or steps < _LEAST_STEPS):
        order = rng.permutation(len(texts))
        for batch_slice in slice_by_size(sizes[order] + _REACH, _WORDS_PER_STEP):
            batch_idx = order[batch_slice]
            terms = PackedTexts(
                np.concatenate([texts[i] for i in batch_idx]),
                counts_to_offsets(sizes[batch_idx]),
            )
            active_rows, grads = compute_gradients(weights, terms, labels[batch_idx])
            for name, grad in grads.items():
                rows = active_rows if name == "table" else slice(None)
                accumulators[name][rows] += (grad**2).sum(
                    axis=tuple(range(1, grad.ndim))
                )
                weights[name][rows] -= (
                    _RATES[name] * grad.T / np.sqrt(accumulators[name][rows])
                ).T
            steps += 1
        epoch += 1
    return weights
