"""Multiprobe LSH with 2-stable projections (Datar et al., 2004; Lv et al., 2007) for maximum inner product search.

Indexed vectors are scaled into the unit ball and augmented with an extra coordinate to give them unit norm. Queries are
normalised and augmented with 0. This reduces maximum inner product to minimum distance, which the hashes preserve.
"""

from dataclasses import dataclass

import numpy as np

_CANDIDATE_HASH_COUNTS = (32, 28, 24, 20, 18, 16, 14, 12, 11, 10, 9, 8, 6, 4, 2)
_WIDTH_PER_DISTANCE, _NARROWEST = 3.0, 0.05


@dataclass(frozen=True)
class HashTables:
    """LSH parameters per table and hash: a random projection divided by slot width, a shift and a bucket key weight."""

    directions: np.ndarray
    shifts: np.ndarray
    key_weights: np.ndarray
    largest_norm: float

    @classmethod
    def draw(
        cls,
        tables: int,
        num_hashes: int,
        dimension: int,
        width: float,
        largest_norm: float,
        seed: int,
    ) -> "HashTables":
        """Generate tables of ``num_hashes`` Gaussian projections each, quantised into slots of the given width."""
        rng = np.random.default_rng(seed)
        shape = (tables, num_hashes)
        directions = rng.standard_normal((*shape, dimension + 1)) / width
        return cls(
            directions,
            rng.random(shape),
            rng.integers(-(2**63), 2**63, shape),
            largest_norm,
        )

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the bucket key for each vector."""
        projections = (
            _augment_vectors(vectors, self.largest_norm) @ self.directions[table].T
            + self.shifts[table]
        )
        return np.floor(projections).astype(np.int64) @ self.key_weights[table]

    def probes(self, queries: np.ndarray, table: int, num_probes: int) -> np.ndarray:
        """Return up to ``num_probes`` bucket keys per query, in decreasing probability of containing a neighbour.

        Each hash may be perturbed by one slot either way. The probability decreases with the sum of squared distances
        to the boundaries crossed, so keeping the ``num_probes`` lowest sums after each hash gives the exact order.
        """
        projections = (
            _augment_queries(queries) @ self.directions[table].T + self.shifts[table]
        )
        slots = np.floor(projections)
        keys = (slots.astype(np.int64) @ self.key_weights[table])[:, None]
        costs = np.zeros((len(queries), 1))
        for weight, slot_offset in zip(
            self.key_weights[table], (projections - slots).T[:, :, None]
        ):
            keys = np.hstack([keys, keys - weight, keys + weight])
            costs = np.hstack(
                [costs, costs + slot_offset**2, costs + (1 - slot_offset) ** 2]
            )
            best_indices = np.argsort(costs, axis=1, kind="stable")[:, :num_probes]
            keys = np.take_along_axis(keys, best_indices, 1)
            costs = np.take_along_axis(costs, best_indices, 1)
        return keys


@dataclass(frozen=True)
class Tuning:
    """Tuned hash tables, the number of probes per table, and the recall measured on known neighbours."""

    tables: HashTables
    probes: int
    recall: float


def tune_hash_tables(
    queries: np.ndarray,
    query_indices: np.ndarray,
    neighbours: np.ndarray,
    largest_norm: float,
    *,
    tables: int,
    max_probes: int,
    recall: float,
    seed: int,
) -> Tuning:
    """Return the most selective tables that reach the target ``recall`` on the known ``neighbours``.

    ``queries[query_indices]`` gives each neighbour's query. Falls back to a single bucket if the target is unreachable.
    """
    dimension = queries.shape[1]
    if len(query_indices):
        mean_distance = np.linalg.norm(
            _augment_queries(queries)[query_indices]
            - _augment_vectors(neighbours, largest_norm),
            axis=1,
        ).mean()
        width = max(_WIDTH_PER_DISTANCE * mean_distance, _NARROWEST)
        for num_hashes in _CANDIDATE_HASH_COUNTS:
            lsh = HashTables.draw(
                tables, num_hashes, dimension, width, largest_norm, seed
            )
            hits = [
                lsh.probes(queries, table, max_probes)[query_indices]
                == lsh.buckets(neighbours, table)[:, None]
                for table in range(tables)
            ]
            cumulative_recall = np.logical_or.accumulate(
                np.any(hits, axis=0), axis=1
            ).mean(axis=0)
            if cumulative_recall[-1] >= recall:
                last_probe = int(np.argmax(cumulative_recall >= recall))
                return Tuning(lsh, last_probe + 1, float(cumulative_recall[last_probe]))
    return single_bucket_tuning(dimension)


def single_bucket_tuning(dimension: int) -> Tuning:
    """Return a brute-force configuration: one table with no hashes, so all vectors share a bucket."""
    return Tuning(
        HashTables.draw(1, 0, dimension, width=1.0, largest_norm=1.0, seed=0),
        probes=1,
        recall=1.0,
    )


def _augment_vectors(vectors: np.ndarray, largest_norm: float) -> np.ndarray:
    scaled = vectors / largest_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
    )


def _augment_queries(queries: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            queries / np.linalg.norm(queries, axis=1, keepdims=True),
            np.zeros(len(queries)),
        ]
    )
