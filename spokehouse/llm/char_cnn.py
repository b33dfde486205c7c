"""A small character-level CNN that classifies a candidate string using its surrounding context.

Characters use separate embeddings inside and outside the candidate. The embedding layer is followed
by one convolution, global max and mean pooling, one hidden layer and an output logit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from spokehouse.llm.arrays import lengths_to_offsets

CONTEXT = 24
_CHUNK_LENGTH = 64
_INPUT_LENGTH = _CHUNK_LENGTH + 2 * CONTEXT
_EMBEDDING = 8
_KERNEL = 5
_FILTERS = 32
_HIDDEN = 24
_CHUNKS_PER_BATCH = 256

Weights = dict[str, np.ndarray]


def encode(text: str, start: int, end: int) -> np.ndarray:
    """Encode the candidate ``text[start:end]`` as character ids, one row per chunk with context.

    Non-ASCII characters share one id, and ids inside the candidate are offset by 128.
    """
    chunk_starts = range(start, max(end, start + 1), _CHUNK_LENGTH)
    encoded = np.zeros((len(chunk_starts), _INPUT_LENGTH), np.uint8)
    for row, chunk_start in zip(encoded, chunk_starts):
        low = max(chunk_start - CONTEXT, 0)
        high = min(chunk_start + _CHUNK_LENGTH, end) + CONTEXT
        char_ids = np.minimum(
            np.frombuffer(text[low:high].encode("utf-32-le"), np.uint32), 127
        )
        char_ids[max(start - low, 0) : end - low] += 128
        left_pad = CONTEXT - (chunk_start - low)
        row[left_pad : left_pad + len(char_ids)] = char_ids
    return encoded


def predict_logits(weights: Weights, candidates: Sequence[np.ndarray]) -> np.ndarray:
    """Return the maximum logit over the chunks of each encoded candidate."""
    if not candidates:
        return np.zeros(0)
    chunks = np.concatenate(candidates)
    batches = np.split(chunks, range(_CHUNKS_PER_BATCH, len(chunks), _CHUNKS_PER_BATCH))
    logits = np.concatenate([forward(weights, batch)[0] for batch in batches])
    offsets = lengths_to_offsets([len(candidate) for candidate in candidates])[:-1]
    return np.maximum.reduceat(logits, offsets).astype(float)


def initial_weights(rng: np.random.Generator) -> Weights:
    layer_shapes = {
        "convolution": (_KERNEL * _EMBEDDING, _FILTERS),
        "hidden": (2 * _FILTERS, _HIDDEN),
        "output": (_HIDDEN, 1),
    }
    weights = {"embedding": rng.normal(0, 0.3, (256, _EMBEDDING))}
    for name, (fan_in, fan_out) in layer_shapes.items():
        weights[name] = rng.normal(0, np.sqrt(2 / fan_in), (fan_in, fan_out))
        weights[f"{name}_bias"] = np.zeros(fan_out)
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, char_ids: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
    """Return a batch's logits and a function that backpropagates their gradient to the weights."""
    embedded = weights["embedding"][char_ids]
    windows = sliding_window_view(embedded, (_KERNEL, _EMBEDDING), axis=(1, 2))
    batch_size, n_windows = windows.shape[:2]
    windows = windows.reshape(batch_size * n_windows, -1)
    conv = np.maximum(windows @ weights["convolution"] + weights["convolution_bias"], 0)
    conv = conv.reshape(batch_size, n_windows, _FILTERS)
    pooled = np.hstack([conv.max(axis=1), conv.mean(axis=1)])
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)

    def backward(d_logits: np.ndarray) -> Weights:
        d_output = d_logits[:, None].astype(hidden.dtype)
        d_hidden = d_output @ weights["output"].T * (hidden > 0)
        d_max, d_mean = np.hsplit(d_hidden @ weights["hidden"].T, 2)
        d_conv = np.repeat(d_mean[:, None] / n_windows, n_windows, axis=1)
        d_conv[
            np.arange(batch_size)[:, None], conv.argmax(axis=1), range(_FILTERS)
        ] += d_max
        d_conv = (d_conv * (conv > 0)).reshape(-1, _FILTERS)
        d_windows = (d_conv @ weights["convolution"].T).reshape(
            batch_size, n_windows, _KERNEL, -1
        )
        d_embedded = np.zeros_like(embedded)
        for shift in range(_KERNEL):
            d_embedded[:, shift : shift + n_windows] += d_windows[:, :, shift]
        grads_by_dim = d_embedded.reshape(-1, _EMBEDDING).T
        grads = {
            "embedding": np.stack(
                [np.bincount(char_ids.ravel(), d, 256) for d in grads_by_dim], 1
            )
        }
        for name, inputs, d_outputs in (
            ("convolution", windows, d_conv),
            ("hidden", pooled, d_hidden),
            ("output", hidden, d_output),
        ):
            grads[name], grads[f"{name}_bias"] = inputs.T @ d_outputs, d_outputs.sum(
                axis=0
            )
        return grads

    return (hidden @ weights["output"] + weights["output_bias"]).ravel(), backward


def train(
    candidates: Sequence[np.ndarray],
    labels: np.ndarray,
    steps: int = 900,
    seed: int = 0,
) -> Weights:
    """Minimize cross-entropy loss with Adam. Each chunk inherits the label of its candidate."""
    rng = np.random.default_rng(seed)
    chunks = np.concatenate(candidates)
    targets = np.repeat(labels, [len(candidate) for candidate in candidates])
    weights = initial_weights(rng)
    moment1, moment2 = (
        {name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(chunks), size=48)
        logits, backward = forward(weights, chunks[batch_idx])
        learning_rate = (
            0.02 * (1 - step / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, grad in backward(
            (sigmoid(logits) - targets[batch_idx]) / len(batch_idx)
        ).items():
            moment1[name] += 0.1 * (grad - moment1[name])
            moment2[name] += 0.01 * (grad**2 - moment2[name])
            weights[name] -= (
                learning_rate * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
            )
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
