"""A convolutional classifier of byte windows (Kim, EMNLP 2014, on bytes instead of words)."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_SIZE = 64
KERNEL_WIDTHS = (2, 3, 4, 5)
MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
PAD_BYTE = ord(" ")

_EMBEDDING_SIZE = 8
_BATCH_SIZE = 64
_LEARNING_RATE = 0.02


def extract_windows(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Extract a fixed-size window at each start offset, padded beyond the matching end offset."""
    padded = np.frombuffer(data + bytes(WINDOW_SIZE), np.uint8)
    windows = sliding_window_view(padded, WINDOW_SIZE)[starts]
    windows[np.arange(WINDOW_SIZE) >= (ends - starts)[:, None]] = PAD_BYTE
    return windows


@dataclass(frozen=True)
class ByteNetwork:
    """A CNN with byte embeddings, filters of several widths, max pooling, ReLU and softmax.

    All filters are stored as columns of one ``kernel``, with narrower filters zero-padded, so
    convolving a batch of windows takes a single matrix multiplication.
    """

    embedding: np.ndarray
    kernel: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    class_bias: np.ndarray

    @classmethod
    def random(
        cls, num_classes: int, num_filters: int, rng: np.random.Generator
    ) -> "ByteNetwork":
        """Create a randomly initialized network with ``num_filters`` filters of each width."""
        kernel_mask = np.arange(MAX_KERNEL_WIDTH).repeat(_EMBEDDING_SIZE)[
            :, None
        ] < np.repeat(KERNEL_WIDTHS, num_filters)
        weights = (
            rng.normal(0, 0.5, (256, _EMBEDDING_SIZE)),
            rng.normal(0, 0.2, kernel_mask.shape) * kernel_mask,
            np.zeros(kernel_mask.shape[1]),
            rng.normal(0, 0.1, (kernel_mask.shape[1], num_classes)),
            np.zeros(num_classes),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        """The trainable parameters."""
        return (
            self.embedding,
            self.kernel,
            self.filter_bias,
            self.output,
            self.class_bias,
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.kernel.dtype)
        for start in range(0, len(windows), _BATCH_SIZE):
            _, feature_maps = self._convolve(windows[start : start + _BATCH_SIZE])
            feature_maps.max(axis=0, out=pooled[start : start + _BATCH_SIZE])
        return self._classify(pooled)[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute the gradients of the mean cross-entropy loss, in the order of ``weights``."""
        patches, feature_maps = self._convolve(windows)
        max_pos = feature_maps.argmax(axis=0)
        batch_idx = np.arange(len(windows))[:, None]
        features, d_logits = self._classify(feature_maps.max(axis=0))
        d_logits[batch_idx[:, 0], labels] -= 1
        d_logits /= len(windows)

        d_pooled = d_logits @ self.output.T * (features > 0)
        d_kernel = np.einsum("wfk,wf->kf", patches[max_pos, batch_idx], d_pooled) * (
            self.kernel != 0
        )
        patch_bytes = sliding_window_view(windows, MAX_KERNEL_WIDTH, axis=1)[
            batch_idx, max_pos
        ].astype(np.intp)
        flat_idx = patch_bytes[..., None] * _EMBEDDING_SIZE + np.arange(_EMBEDDING_SIZE)
        d_patches = d_pooled[..., None] * self.kernel.T
        d_embedding = np.bincount(
            flat_idx.ravel(), d_patches.ravel(), self.embedding.size
        ).reshape(256, -1)
        return (
            d_embedding,
            d_kernel,
            d_pooled.sum(axis=0),
            features.T @ d_logits,
            d_logits.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and feature maps, indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        views = sliding_window_view(embedded, len(self.kernel), axis=1)[
            :, ::_EMBEDDING_SIZE
        ]
        patches = np.ascontiguousarray(views.transpose(1, 0, 2))
        feature_maps = patches.reshape(-1, len(self.kernel)) @ self.kernel
        return patches, feature_maps.reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.class_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    texts: list[bytes], labels: np.ndarray, num_filters: int, num_steps: int, seed: int
) -> ByteNetwork:
    """Train a network with Adam on random windows of non-empty ``texts``. Labels are zero-based.

    Every fourth window is truncated so that the network also handles texts of one or two words.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.random(labels.max() + 1, num_filters, rng)
    data = b"".join(texts)
    sizes = np.array([len(text) for text in texts])
    offsets = np.cumsum(sizes) - sizes
    moments = [
        (np.zeros(param.shape), np.zeros(param.shape)) for param in network.weights
    ]
    for step in range(1, num_steps + 1):
        sample_idx = rng.integers(len(texts), size=_BATCH_SIZE)
        starts = offsets[sample_idx] + rng.integers(
            np.maximum(sizes[sample_idx] - WINDOW_SIZE, 0) + 1
        )
        max_lengths = np.where(
            np.arange(_BATCH_SIZE) % 4,
            WINDOW_SIZE,
            rng.integers(2, WINDOW_SIZE // 2, _BATCH_SIZE),
        )
        windows = extract_windows(
            data,
            starts,
            np.minimum(starts + max_lengths, (offsets + sizes)[sample_idx]),
        )
        gradients = network.gradients(windows, labels[sample_idx])
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / num_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            network.weights, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
