"""A convolutional text classifier (Kim, 2014) on hashed words."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import offsets, tokenize_words, concat_ranges, hash_words

_PADDING = 0
_STEM_CHARACTERS = 5
_FEWEST_TEXTS, _FREQUENT_SHARE = 10, 0.01
_GRID = 256
_POSITIONS_PER_STEP = 1 << 14


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters."""

    buckets: int = 1 << 18
    dimension: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 400
    batch: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.1
    seed: int = 0


@dataclass
class TextNetwork:
    """A text CNN with embeddings, filters of several widths, global max pooling and a logistic output.

    ``kernels[offset, dimension, filter]`` is 0 beyond a filter's width. Each bucket is reserved for its most frequent
    hash, stored in ``owners``, because some words in a long text would otherwise collide with it by chance.
    """

    owners: np.ndarray
    embeddings: np.ndarray
    kernels: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Score texts given their concatenated word hashes and per-text word counts."""
        padded, bounds = self._pad(hashes, counts)
        pooled = np.full((len(counts), len(self.biases)), -np.inf)
        for start in range(0, bounds[-1], _POSITIONS_PER_STEP):
            feature_maps = self._convolve(
                padded[start : start + _POSITIONS_PER_STEP + len(self.kernels)]
            )
            first, last = np.searchsorted(
                bounds, [start, start + feature_maps.shape[1] - 1], "right"
            )
            chunk_max = np.maximum.reduceat(
                feature_maps, np.maximum(bounds[first - 1 : last] - start, 0), axis=1
            )
            pooled[first - 1 : last] = np.maximum(pooled[first - 1 : last], chunk_max.T)
        return self._decide(pooled)[1]

    def gradients(
        self, hashes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return mean log loss gradients as (``dense_weights`` gradients, buckets, their embedding gradients)."""
        padded, bounds = self._pad(hashes, counts)
        feature_maps = self._convolve(padded)
        max_indices = np.array(
            [
                start + feature_maps[:, start:stop].argmax(axis=1)
                for start, stop in pairwise(bounds)
            ]
        )
        hidden, probabilities = self._decide(
            np.take_along_axis(feature_maps, max_indices.T, 1).T
        )
        logit_grads = (probabilities - labels) / len(labels)
        pooled_grads = logit_grads[:, None] * self.output * (hidden > 0)
        windows = padded[max_indices[:, :, None] + np.arange(len(self.kernels))]
        kernel_grads = np.einsum(
            "tf,tfobd->odf", pooled_grads, self.embeddings[windows]
        ) * (self.kernels != 0)
        window_grads = np.einsum("tf,odf->tfod", pooled_grads, self.kernels)[
            :, :, :, None
        ].repeat(2, axis=3)
        dense_grads = [
            kernel_grads,
            pooled_grads.sum(axis=0),
            logit_grads @ hidden,
            logit_grads.sum(keepdims=True),
        ]
        return (
            dense_grads,
            windows[windows != _PADDING],
            window_grads[windows != _PADDING],
        )

    def dense_weights(self) -> list[np.ndarray]:
        """Return all weights except the embeddings."""
        return [self.kernels, self.biases, self.output, self.output_bias]

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return the embedding index for each hash. Hashes not in ``owners`` map to the all-zero padding row."""
        buckets = _hash_to_bucket(hashes, len(self.owners))
        return np.where(self.owners[buckets] == hashes, buckets, _PADDING)

    def _pad(
        self, hashes: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bucket indices and text boundaries, padding both ends of each text so no window spans two texts."""
        pad_width = len(self.kernels)
        bounds = offsets(counts + 2 * pad_width)
        padded = np.full((bounds[-1] + pad_width, 2), _PADDING, np.int32)
        padded[concat_ranges(bounds[:-1] + pad_width, counts)] = self.buckets(hashes)
        return padded, bounds

    def _convolve(self, padded: np.ndarray) -> np.ndarray:
        """Return each filter's feature map over the positions followed by at least a full kernel width."""
        embedded = self.embeddings.take(padded[:, 0], axis=0) + self.embeddings.take(
            padded[:, 1], axis=0
        )
        num_positions = len(padded) - len(self.kernels)
        return sum(
            kernel.T @ embedded[offset : offset + num_positions].T
            for offset, kernel in enumerate(self.kernels)
        )

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.biases, 0)
        return hidden, 0.5 + 0.5 * np.tanh(
            (hidden @ self.output + self.output_bias) / 2
        )


def encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a (word hash, stem hash) pair for each word, and the word count per text.

    A word's embedding is the sum of the embeddings of both hashes, so its different forms share weights via the stem.
    """
    words, counts = tokenize_words(texts)
    hashes = np.column_stack([hash_words(words), ~hash_words(words, _STEM_CHARACTERS)])
    return hashes.astype(np.int32), counts


def train_network(
    texts: Sequence[np.ndarray], labels: np.ndarray, settings: NetworkSettings
) -> TextNetwork:
    """Train a network on texts encoded as word hashes, using class-balanced batches.

    If either class has no examples, every text scores 0.5.
    """
    rng = np.random.default_rng(settings.seed)
    network = _initial_network(settings, rng)
    indices_by_label = [np.flatnonzero(~labels), np.flatnonzero(labels)]
    if not all(map(len, indices_by_label)):
        network.output[:] = network.output_bias[:] = 0
        return network

    network.owners = _most_frequent_hashes(texts, settings.buckets)
    doc_freqs = np.zeros((2, settings.buckets))
    for hashes, label in zip(texts, labels.astype(int)):
        doc_freqs[label, network.buckets(hashes)] += 1
    # Initialise rare word embeddings to 0 so that long texts do not accumulate noise from them.
    is_frequent = doc_freqs.sum(axis=0) >= max(
        _FEWEST_TEXTS, _FREQUENT_SHARE * len(texts)
    )
    network.embeddings[is_frequent] = rng.normal(
        0, 0.02, (is_frequent.sum(), settings.dimension)
    )
    network.embeddings[:, 0] = _bucket_evidence(doc_freqs)
    moments = [np.zeros((2, *weights.shape)) for weights in network.dense_weights()]
    for step in range(1, settings.steps + 1):
        batch = np.concatenate(
            [rng.choice(indices, settings.batch // 2) for indices in indices_by_label]
        )
        hashes = np.concatenate([texts[index] for index in batch])
        counts = [len(texts[index]) for index in batch]
        dense_grads, buckets, embedding_grads = network.gradients(
            hashes, np.array(counts), labels[batch]
        )
        decay = 1 - step / (settings.steps + 1)
        np.subtract.at(
            network.embeddings,
            buckets,
            settings.embedding_rate * decay * embedding_grads,
        )
        for weights, gradient, moment in zip(
            network.dense_weights(), dense_grads, moments
        ):
            weights -= (
                settings.learning_rate * decay * _adam_direction(gradient, moment, step)
            )

    # Quantise the weights so that all sums are exact and a text's score does not depend on the rest of its batch.
    for weights in (network.embeddings, *network.dense_weights()):
        weights[:] = np.round(weights * _GRID) / _GRID
    return network


def _initial_network(
    settings: NetworkSettings, rng: np.random.Generator
) -> TextNetwork:
    """Initialise a network with filters biased towards the first embedding dimension, which holds unigram evidence."""
    widths = np.repeat(settings.widths, settings.filters_per_width)
    kernels = rng.normal(0, 0.3, (widths.max(), settings.dimension, len(widths)))
    kernels[:, 0] = np.abs(kernels[:, 0]) + 0.5 / widths
    kernels *= np.arange(widths.max())[:, None, None] < widths
    embeddings = np.zeros((settings.buckets, settings.dimension), np.float32)
    owners = np.zeros(settings.buckets, np.int32)
    biases = np.full(len(widths), 0.1)
    output_weights = rng.normal(0.1, 0.1, len(widths))
    return TextNetwork(
        owners,
        embeddings,
        kernels.astype(np.float32),
        biases,
        output_weights,
        np.array([-1.0]),
    )


def _hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return hashes % (num_buckets - 1) + 1


def _most_frequent_hashes(texts: Sequence[np.ndarray], num_buckets: int) -> np.ndarray:
    distinct, counts = map(
        np.asarray,
        pa.chunked_array([hashes.ravel() for hashes in texts]).value_counts().flatten(),
    )
    ranked_hashes = distinct[np.argsort(-counts, kind="stable")]
    used_buckets, first_indices = np.unique(
        _hash_to_bucket(ranked_hashes, num_buckets), return_index=True
    )
    owners = np.zeros(num_buckets, np.int32)
    owners[used_buckets] = ranked_hashes[first_indices]
    return owners


def _bucket_evidence(counts: np.ndarray, z: float = 2.0) -> np.ndarray:
    """Score each bucket by how far the Wilson lower bound of its positive rate exceeds the base rate.

    With this initialisation a few dozen positive examples suffice; with random initialisation, max pooling would
    overfit to their rare words.
    """
    total = counts.sum(axis=0)
    lower_bound = (
        counts[1]
        + z**2 / 2
        - z * np.sqrt(counts[0] * counts[1] / np.maximum(total, 1) + z**2 / 4)
    ) / (total + z**2)
    return np.maximum(lower_bound - counts[1].sum() / max(total.sum(), 1), 0) * 2


def _adam_direction(gradient: np.ndarray, moment: np.ndarray, step: int) -> np.ndarray:
    moment[0] += 0.1 * (gradient - moment[0])
    moment[1] += 0.001 * (gradient**2 - moment[1])
    return moment[0] / (1 - 0.9**step) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8)
