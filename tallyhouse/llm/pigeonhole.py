"""Find all 64-bit fingerprints within a Hamming distance, using the general pigeonhole principle (Qin et al., 2018).

The bits are split into m partitions, with thresholds of at least -1 that sum to ``distance - m + 1``. Any pair within
the distance is then within the threshold on at least one partition. Every such allocation gives exact results, so each
fingerprint uses the one with the lowest estimated cost, avoiding partitions where its value is frequent.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.batches import sum_partition_vectors, chunk_slices, concat_ranges
from tallyhouse.llm.tiles import search_cells
from tallyhouse.operators.components import merge_trees

BITS = 64

_HISTOGRAM_BITS = 11
_PAIRS_PER_STEP = 1 << 20


@dataclass(frozen=True)
class BitPartition:
    """A set of bit positions, with one histogram for each small group of them.

    ``shares[group][value, d]`` is the fraction of fingerprints at Hamming distance d from ``value`` on those bits.
    """

    bits: np.ndarray
    shares: Sequence[np.ndarray]
    fingerprints: int

    def costs(self, queries: np.ndarray, distance: int) -> np.ndarray:
        """Estimate the number of probes plus candidates per query, for each threshold from -1 to ``distance``.

        Bits within a histogram are counted jointly, and different histograms are assumed to be independent.
        """
        counts = np.zeros((len(queries), distance + 1))
        counts[:, 0] = self.fingerprints
        for bits, histogram in zip(_histogram_bits(self.bits), self.shares):
            query_freqs = histogram[_extract_bits(queries, bits)]
            counts = np.column_stack(
                [
                    (counts[:, : d + 1] * query_freqs[:, d::-1]).sum(axis=1)
                    for d in range(distance + 1)
                ]
            )
        num_probes = np.array(
            [math.comb(len(self.bits), d) for d in range(distance + 1)], np.float64
        )
        return np.column_stack(
            [np.zeros(len(queries)), np.cumsum(counts + num_probes, axis=1)]
        )


def link_similar_fingerprints(
    fingerprints: DataFrame,
    count: int,
    distance: int,
    num_partitions: int | None = None,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Return ``node``, ``parent`` edges with the same connected components as the graph of pairs within ``distance``.

    The input has ``count`` distinct values of ``fingerprint``. Every candidate is verified, but each tile returns a
    spanning forest rather than all its pairs. ``num_partitions``, the number of bit partitions, affects only the cost
    and is derived from ``count`` by default.
    """
    partitions = _fit_partitions(
        fingerprints,
        count,
        distance,
        num_partitions or _choose_partition_count(count, distance),
    )
    num_tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_cells = max(1, 2 * count / tile_rows, num_tasks / len(partitions))
    cell_bits = min(
        math.ceil(math.log2(target_cells)),
        *(len(partition.bits) for partition in partitions),
    )

    def index_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition_idx, partition in enumerate(partitions):
                cell = partition_idx << cell_bits | _extract_bits(
                    _unsigned_fingerprints(batch), partition.bits[:cell_bits]
                )
                yield batch.append_column("cell", pa.array(cell))

    def search_tile(cell: int, entries: pa.Table, probes: pa.Table) -> pa.Table:
        bits = partitions[cell >> cell_bits].bits[cell_bits:]
        return _spanning_links(
            _unsigned_fingerprints(entries),
            _unsigned_fingerprints(probes),
            probes["radius"].to_numpy(),
            bits,
            distance,
        )

    entries_df = fingerprints.mapInArrow(
        index_fingerprints, "fingerprint bigint, cell bigint"
    )
    probes_df = fingerprints.mapInArrow(
        lambda batches: _route_fingerprints(batches, partitions, distance, cell_bits),
        "fingerprint bigint, cell bigint, radius tinyint",
    )
    entries_df, probes_df = (
        df.withColumn("salt", col("fingerprint")) for df in (entries_df, probes_df)
    )
    return search_cells(
        entries_df,
        probes_df,
        search_tile,
        "node bigint, parent bigint",
        tile_rows,
        4 * tile_rows,
    )


def group_correlated_bits(
    co_occurrences: np.ndarray, count: int, num_partitions: int
) -> list[np.ndarray]:
    """Split the bits into evenly sized partitions, greedily adding the most correlated unassigned bit to each.

    ``co_occurrences[i, j]`` counts the fingerprints that have both bits set. Grouping correlated bits concentrates the
    skew in a few partitions, which the thresholds can avoid, instead of making all of them less selective.
    """
    freqs = co_occurrences / max(count, 1)
    covariance = freqs - np.outer(freqs.diagonal(), freqs.diagonal())
    std_products = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    abs_correlation = np.divide(
        np.abs(covariance),
        std_products,
        out=np.ones_like(std_products),
        where=std_products > 0,
    )
    unassigned, groups = list(range(BITS)), []
    for slots in np.array_split(np.arange(BITS), num_partitions):
        group = []
        for _ in slots:
            group.append(
                unassigned.pop(
                    int(
                        abs_correlation[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        # Put the least correlated bits first, because the leading bits determine the cell.
        groups.append(np.array(group[::-1]))
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return each query's minimum-cost thresholds, using dynamic programming over the partitions.

    ``costs[partition][query, t + 1]`` is the cost of threshold t, for t from -1 to the distance.
    """
    num_queries, num_budgets = costs[0].shape
    min_costs, choices = costs[0], [
        np.broadcast_to(np.arange(num_budgets), costs[0].shape)
    ]
    for partition_costs in costs[1:]:
        options = [
            partition_costs[:, : budget + 1] + min_costs[:, budget::-1]
            for budget in range(num_budgets)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    remaining_budget = np.full(num_queries, num_budgets - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(num_queries), remaining_budget])
        remaining_budget = remaining_budget - allocations[-1]
    return np.column_stack(allocations[::-1]) - 1


def _choose_partition_count(count: int, distance: int) -> int:
    """Return the number of partitions with the lowest estimated cost, assuming uniformly random bits."""

    def estimate_cost(num_partitions: int) -> float:
        budgets = map(len, np.array_split(np.arange(distance + 1), num_partitions))
        num_probes = sum(
            math.comb(BITS // num_partitions, d)
            for budget in budgets
            for d in range(budget)
        )
        return num_probes * (1 + count / 2 ** (BITS // num_partitions))

    return min(range(2, min(distance + 2, BITS) + 1), key=estimate_cost)


def _fit_partitions(
    fingerprints: DataFrame, count: int, distance: int, num_partitions: int
) -> list[BitPartition]:
    def count_co_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            bits = (
                _unsigned_fingerprints(batch)[:, None]
                >> np.arange(BITS, dtype=np.uint64)
                & 1
            ).astype(np.float64)
            yield (bits.T @ bits).ravel()

    co_occurrences = sum_partition_vectors(
        fingerprints, count_co_occurrences, BITS * BITS
    ).reshape(BITS, BITS)
    groups = group_correlated_bits(co_occurrences, count, num_partitions)
    subgroups = [bits for group in groups for bits in _histogram_bits(group)]
    values = np.arange(1 << _HISTOGRAM_BITS)

    def compute_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield np.concatenate(
                [
                    np.bincount(
                        _extract_bits(_unsigned_fingerprints(batch), bits),
                        None,
                        len(values),
                    )
                    for bits in subgroups
                ]
            )

    histograms = sum_partition_vectors(
        fingerprints, compute_histograms, len(subgroups) * len(values)
    ).reshape(len(subgroups), -1) / max(count, 1)
    masks_by_distance = [
        values[np.bitwise_count(values) == d] for d in range(distance + 1)
    ]
    distance_freqs = (
        np.column_stack(
            [freqs[values[:, None] ^ masks].sum(axis=1) for masks in masks_by_distance]
        )
        for freqs in histograms
    )
    return [
        BitPartition(
            group, [next(distance_freqs) for _ in _histogram_bits(group)], count
        )
        for group in groups
    ]


def _route_fingerprints(
    batches: Iterator[pa.RecordBatch],
    partitions: Sequence[BitPartition],
    distance: int,
    cell_bits: int,
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to the cells within its thresholds, with the remaining radius for the non-cell bits."""
    for batch in batches:
        queries = _unsigned_fingerprints(batch)
        allocation = allocate_thresholds(
            [partition.costs(queries, distance) for partition in partitions]
        )
        for partition_idx, (partition, thresholds) in enumerate(
            zip(partitions, allocation.T.astype(np.int8))
        ):
            base_cell = partition_idx << cell_bits | _extract_bits(
                queries, partition.bits[:cell_bits]
            )
            for mask in _bit_flip_masks(cell_bits, int(thresholds.max())).tolist():
                radius = thresholds - mask.bit_count()
                probes = pa.record_batch(
                    {
                        "fingerprint": batch["fingerprint"],
                        "cell": base_cell ^ mask,
                        "radius": radius,
                    }
                )
                yield probes.filter(radius >= 0)


def _spanning_links(
    entries: np.ndarray,
    queries: np.ndarray,
    radii: np.ndarray,
    bits: np.ndarray,
    distance: int,
) -> pa.Table:
    nodes, node_idx = np.unique(np.concatenate([queries, entries]), return_inverse=True)
    root = np.arange(len(nodes))
    for query_idx, entry_idx in _iter_candidate_pairs(
        _extract_bits(entries, bits), _extract_bits(queries, bits), radii, len(bits)
    ):
        is_match = np.bitwise_count(queries[query_idx] ^ entries[entry_idx]) <= distance
        root = merge_trees(
            root,
            node_idx[
                np.stack([query_idx[is_match], len(queries) + entry_idx[is_match]])
            ],
        )
    nodes, has_parent = nodes.view(np.int64), root != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "parent": nodes[root[has_parent]]})


def _iter_candidate_pairs(
    keys: np.ndarray, query_keys: np.ndarray, radii: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query indices, key indices) for all keys within each query's radius, in chunks of bounded size."""
    order = np.argsort(keys)
    unique_keys, starts, sizes = np.unique(
        keys[order], return_index=True, return_counts=True
    )
    for radius in np.unique(radii).tolist():
        masks = _bit_flip_masks(width, radius)
        radius_query_idx = np.flatnonzero(radii == radius)
        for query_chunk in chunk_slices(
            np.full(len(radius_query_idx), len(masks)), _PAIRS_PER_STEP
        ):
            probe_keys = query_keys[radius_query_idx[query_chunk], None] ^ masks
            key_idx = np.searchsorted(unique_keys, probe_keys) % len(unique_keys)
            exists = unique_keys[key_idx] == probe_keys
            query_idx = radius_query_idx[query_chunk][exists.nonzero()[0]]
            key_idx = key_idx[exists]
            for pair_chunk in chunk_slices(sizes[key_idx], _PAIRS_PER_STEP):
                counts = sizes[key_idx[pair_chunk]]
                yield np.repeat(query_idx[pair_chunk], counts), order[
                    concat_ranges(starts[key_idx[pair_chunk]], counts)
                ]


def _bit_flip_masks(width: int, radius: int) -> np.ndarray:
    """Return all masks of ``width`` bits with at most ``radius`` of them set."""
    bit_combinations = (
        bits for size in range(radius + 1) for bits in combinations(range(width), size)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int64
    )


def _histogram_bits(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))


def _extract_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Pack the given bits of each fingerprint into one integer."""
    values = np.zeros(len(fingerprints), np.uint64)
    for position, bit in enumerate(bits.tolist()):
        values |= (fingerprints >> bit & 1) << position
    return values.view(np.int64)


def _unsigned_fingerprints(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)
