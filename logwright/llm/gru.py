"""NumPy training and inference for a bidirectional GRU that classifies bytes.

Texts are split into segments of ``SEGMENT_LENGTH`` bytes, which the network reads in both
directions. This bounds the backpropagation depth and allows vectorizing across many segments.
"""

from typing import NamedTuple

import numpy as np

from logwright.llm.tasks import lengths_to_offsets

SEGMENT_LENGTH = 96
# Pads the last segment of a text. This byte never occurs in UTF-8.
PAD_BYTE = 0xFF

_SEGMENT_BATCH_SIZE = 256


class GRUParameters(NamedTuple):
    """Network weights or their gradients. Gates are ordered update, reset, candidate."""

    embedding: np.ndarray  # gate, direction, byte, unit
    recurrent: np.ndarray  # gate, direction, unit, unit
    readout: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label


def segment_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded segments, one per row, and return them with each text's row offsets.

    ASCII letters are lowercased because a sample has too few capitals to learn them separately.
    """
    counts = [max(-(-len(text) // SEGMENT_LENGTH), 1) for text in texts]
    padded = (
        text.lower().ljust(n * SEGMENT_LENGTH, bytes([PAD_BYTE]))
        for text, n in zip(texts, counts)
    )
    return np.frombuffer(b"".join(padded), np.uint8).reshape(
        -1, SEGMENT_LENGTH
    ), lengths_to_offsets(counts)


def predict_byte_probabilities(
    network: GRUParameters, segments: np.ndarray
) -> np.ndarray:
    """Return per-byte label probabilities with axes (label, position, segment)."""
    inputs = _bidirectional_indices(segments)
    states = np.zeros(
        (2, len(inputs) + 1, len(segments), network.readout.shape[2]), np.float32
    )
    for step, input_ids in enumerate(inputs):
        _gru_step(network, input_ids, states[:, step], out=states[:, step + 1])
    return _softmax_output(network, states[:, 1:])


def predict_pooled_probabilities(
    network: GRUParameters, texts: list[bytes]
) -> np.ndarray:
    """Return label probabilities for each text, mean-pooled over its bytes."""
    segments, offsets = segment_texts(texts)
    sums = np.empty((len(segments), len(network.bias)))
    for start in range(0, len(segments), _SEGMENT_BATCH_SIZE):
        batch = segments[start : start + _SEGMENT_BATCH_SIZE]
        masked_probs = predict_byte_probabilities(network, batch) * (
            batch.T != PAD_BYTE
        ).astype(np.float32, order="C")
        sums[start : start + len(batch)] = masked_probs.sum(axis=1).T
    totals = np.add.reduceat(sums, offsets[:-1])
    return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def init_network(
    num_labels: int, units: int, rng: np.random.Generator
) -> GRUParameters:
    """Initialize random weights, varying update gate biases to cover short to long timescales."""
    embedding = rng.normal(0, 0.5, (3, 2, 256, units))
    embedding[0] += np.linspace(-1, 3, units)
    recurrent = rng.normal(0, units**-0.5, (3, 2, units, units))
    readout = rng.normal(0, units**-0.5, (2, num_labels, units))
    weights = embedding, recurrent, readout, np.zeros(num_labels)
    return GRUParameters(*(array.astype(np.float32) for array in weights))


def compute_loss_and_gradients(
    network: GRUParameters, segments: np.ndarray, labels: np.ndarray
) -> tuple[float, GRUParameters]:
    """Compute mean per-byte cross-entropy and its gradients by backpropagation through time."""
    inputs = _bidirectional_indices(segments)
    steps = len(inputs)
    units = network.readout.shape[2]
    dtype = network.bias.dtype
    states = np.zeros((2, steps + 1, len(segments), units), dtype)
    cache = [
        _gru_step(network, inputs[t], states[:, t], out=states[:, t + 1])
        for t in range(steps)
    ]
    probabilities = _softmax_output(network, states[:, 1:])

    loss_weights = (segments.T != PAD_BYTE) / np.count_nonzero(segments != PAD_BYTE)
    one_hot = (np.arange(len(network.bias))[:, None] == labels)[:, None, :]
    loss = -np.sum(loss_weights * one_hot * np.log(probabilities + 1e-30))
    d_logits = (loss_weights * (probabilities - one_hot)).astype(dtype)
    d_scores = np.stack([d_logits, d_logits[:, ::-1]]).reshape(2, len(one_hot), -1)
    d_readout = d_scores @ states[:, 1:].reshape(2, -1, units)
    d_states = (d_scores.mT @ network.readout).reshape(2, steps, -1, units)

    d_inputs = np.empty((3, 2, steps, len(segments), units), dtype)
    d_hidden_proj = np.empty_like(d_inputs)
    d_state = np.zeros_like(states[:, 0])
    for t in reversed(range(steps)):
        update, reset, candidate, candidate_proj = cache[t]
        d_state += d_states[:, t]
        d_candidate = d_state * (1 - update)
        d_pre_tanh = d_candidate * (1 - candidate**2)
        d_inputs[0, :, t] = d_hidden_proj[0, :, t] = (
            d_candidate * update * (states[:, t] - candidate)
        )
        d_inputs[1, :, t] = d_hidden_proj[1, :, t] = (
            d_pre_tanh * candidate_proj * reset * (1 - reset)
        )
        d_inputs[2, :, t], d_hidden_proj[2, :, t] = d_pre_tanh, d_pre_tanh * reset
        d_state = d_state * update + (
            d_hidden_proj[:, :, t] @ network.recurrent.mT
        ).sum(axis=0)

    d_recurrent = states[:, :-1].reshape(2, -1, units).mT @ d_hidden_proj.reshape(
        3, 2, -1, units
    )
    flat_indices = (
        inputs.transpose(1, 0, 2)[..., None] * units + np.arange(units)
    ).ravel()
    d_embedding = [
        np.bincount(flat_indices, d_gate.ravel(), 2 * 256 * units)
        for d_gate in d_inputs
    ]
    d_embedding = np.reshape(d_embedding, network.embedding.shape).astype(dtype)
    return loss, GRUParameters(
        d_embedding, d_recurrent, d_readout, d_logits.sum(axis=(1, 2))
    )


def train(
    segments: np.ndarray,
    labels: np.ndarray,
    units: int,
    steps: int,
    batch_size: int = 64,
    seed: int = 0,
) -> GRUParameters:
    """Train a network with Adam and class-balanced sampling. ``labels`` are zero-based."""
    rng = np.random.default_rng(seed)
    network = init_network(labels.max() + 1, units, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(segments), (steps, batch_size), p=sample_weights / sample_weights.sum()
    )
    for step, indices in enumerate(batches, start=1):
        _, gradients = compute_loss_and_gradients(
            network, segments[indices], labels[indices]
        )
        clip_divisor = max(
            np.sqrt(sum(np.sum(gradient**2) for gradient in gradients)), 1.0
        )
        learning_rate = 0.03 * min(1.0, 2.05 - 2 * step / steps)
        for param, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient / clip_divisor - m)
            v += 0.01 * ((gradient / clip_divisor) ** 2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
            )
    return network


def _bidirectional_indices(segments: np.ndarray) -> np.ndarray:
    """Return embedding indices with axes (step, direction, segment). Direction 1 is reversed."""
    forward_ids = segments.T.astype(np.intp)
    return np.ascontiguousarray(
        np.stack([forward_ids, forward_ids[::-1] + 256], axis=1)
    )


def _gru_step(
    network: GRUParameters, input_ids: np.ndarray, state: np.ndarray, out: np.ndarray
) -> tuple:
    """Write the next hidden state to ``out`` and return the activations for backpropagation."""
    gates = network.embedding.reshape(3, 2 * 256, -1).take(input_ids, axis=1)
    hidden_proj = state @ network.recurrent
    sigmoid_gates, (update, reset, candidate) = gates[:2], gates
    # Compute the sigmoid via tanh, which is fastest in NumPy.
    sigmoid_gates += hidden_proj[:2]
    sigmoid_gates *= 0.5
    np.tanh(sigmoid_gates, out=sigmoid_gates)
    sigmoid_gates *= 0.5
    sigmoid_gates += 0.5
    candidate += reset * hidden_proj[2]
    np.tanh(candidate, out=candidate)
    np.subtract(state, candidate, out=out)
    out *= update
    out += candidate
    return update, reset, candidate, hidden_proj[2]


def _softmax_output(network: GRUParameters, states: np.ndarray) -> np.ndarray:
    _, steps, num_segments, units = states.shape
    scores = (network.readout @ states.reshape(2, -1, units).mT).reshape(
        2, -1, steps, num_segments
    )
    logits = scores[0] + scores[1, :, ::-1] + network.bias[:, None, None]
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
