"""Approximate nearest neighbour search by inner product, using multiprobe hash tables.

The buckets of each table are partitioned into cells of a few thousand vectors. A query is routed only to the cells of
the buckets that it probes, regardless of the index size. Candidates are scored exactly within each cell, and the top
results are merged across tables.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, desc, lit, size, sqrt, xxhash64

from tallyhouse.llm.batches import to_list_array, chunk_slices, offsets, concat_ranges
from tallyhouse.llm.stable_hash import Tuning, single_bucket_tuning, tune_hash_tables
from tallyhouse.llm.tiles import search_cells
from tallyhouse.operators.lineage import checkpoint_as_table
from tallyhouse.operators.ordered import first_per_key

_ELEMENTS_PER_STEP = 1 << 19
_CANDIDATES_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"


@dataclass(frozen=True)
class SearchSettings:
    """Index settings. The index is tuned to ``recall`` against the exact neighbours of at most ``sample`` queries."""

    recall: float = 0.96
    sample: int = 200
    tables: int = 4
    max_probes: int = 400
    vectors_per_tile: int = 8192
    queries_per_tile: int = 4096
    seed: int = 0


class _ScoredPairs(NamedTuple):
    """Query-vector pairs and their scores, as parallel arrays."""

    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` for the top ``k`` vectors found per query.

    Both inputs need an integer ``vec_id`` and an ``embedding``. The score is the double-precision inner product, ties
    are broken by the smaller id, and a query never matches its own id. Rows with a null id are ignored, as are vectors
    that are null, zero or have a null or non-finite component. Short vectors are zero-padded, duplicate rows count
    once, and queries with the same id share one result list. A query whose buckets hold fewer than ``k`` vectors falls
    back to a brute-force search.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_vectors, dimension, max_norm = vectors.agg(
        count("*"), F.max(size("embedding")), F.max("norm")
    ).first()
    dimension = max(
        dimension or 1, queries.agg(F.max(size("embedding"))).first()[0] or 1
    )
    vectors = vectors.drop("norm")
    queries = queries.drop("norm")
    tuning = _tune_on_sample(vectors, queries, k, dimension, max_norm or 1.0, settings)
    num_cells = max(1, math.ceil(2 * num_vectors / settings.vectors_per_tile))
    approx_df, _ = checkpoint_as_table(
        _search(vectors, queries, k, tuning, dimension, num_cells, settings)
    )
    complete_ids_df = approx_df.filter(col("rank") == k).select(
        col("query_id").alias("vec_id")
    )
    incomplete_df, num_incomplete = checkpoint_as_table(
        queries.join(complete_ids_df, "vec_id", "left_anti")
    )
    if not num_incomplete:
        return approx_df
    exact_df = _search(
        vectors,
        incomplete_df,
        k,
        single_bucket_tuning(dimension),
        dimension,
        1,
        settings,
    )
    return approx_df.join(
        incomplete_df.select(col("vec_id").alias("query_id")), "query_id", "left_anti"
    ).union(exact_df)


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    tuning: Tuning,
    dimension: int,
    num_cells: int,
    settings: SearchSettings,
) -> DataFrame:
    entries_df = vectors.mapInArrow(
        lambda batches: _index_vectors(batches, tuning, dimension, num_cells),
        f"{vectors.schema.toDDL()}, cell bigint, bucket bigint",
    )
    probes_df = queries.mapInArrow(
        lambda batches: _route_queries(batches, tuning, dimension, num_cells),
        f"{queries.schema.toDDL()}, cell bigint, buckets array<bigint>",
    )
    candidates_df = search_cells(
        entries_df.withColumn("salt", xxhash64("vec_id", "embedding")),
        probes_df.withColumn("salt", xxhash64("vec_id", "embedding")),
        lambda _, tile_entries, tile_probes: _search_tile(
            tile_entries, tile_probes, k, dimension
        ),
        _CANDIDATES_SCHEMA,
        settings.vectors_per_tile,
        settings.queries_per_tile,
    )
    sorted_df = candidates_df.repartition("query_id").sortWithinPartitions("query_id")
    return sorted_df.mapInArrow(
        lambda batches: _merge_top_k(batches, k),
        "query_id bigint, rank int, vec_id bigint, score double",
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    with_norm_df = df.select(
        col("vec_id").cast("bigint"), "embedding", sqrt(squared_norm).alias("norm")
    )
    return with_norm_df.filter(
        col("vec_id").isNotNull() & (col("norm") > 0) & (col("norm") < math.inf)
    )


def _tune_on_sample(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    dimension: int,
    max_norm: float,
    settings: SearchSettings,
) -> Tuning:
    """Compute exact neighbours for a sample of queries and tune the hash tables to the target recall on them."""
    shuffled_df = queries.dropDuplicates(["vec_id"]).orderBy(
        xxhash64(lit(settings.seed), "vec_id")
    )
    sample = shuffled_df.limit(settings.sample).toArrow().sort_by("vec_id")
    query_ids = sample["vec_id"].to_numpy()
    query_matrix = _to_matrix(sample["embedding"], dimension)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("vec_id")
            scores = query_matrix @ _to_matrix(batch["embedding"], dimension).T
            top_idx = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            yield _with_columns(
                batch.take(top_idx.ravel()),
                query_id=np.repeat(query_ids, top_idx.shape[1]),
                score=np.take_along_axis(scores, top_idx, 1).ravel(),
            )

    scored_df = vectors.mapInArrow(
        score_batches, f"{vectors.schema.toDDL()}, query_id bigint, score double"
    )
    non_self_df = scored_df.filter(col("query_id") != col("vec_id"))
    ground_truth = first_per_key(
        non_self_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    ).toArrow()
    return tune_hash_tables(
        query_matrix,
        np.searchsorted(query_ids, ground_truth["query_id"].to_numpy()),
        _to_matrix(ground_truth["embedding"], dimension),
        max_norm,
        tables=settings.tables,
        max_probes=settings.max_probes,
        recall=settings.recall,
        seed=settings.seed,
    )


def _index_vectors(
    batches: Iterator[pa.RecordBatch], tuning: Tuning, dimension: int, num_cells: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_matrix(batch["embedding"], dimension)
        for table_idx in range(len(tuning.tables.shifts)):
            buckets = tuning.tables.buckets(vectors, table_idx)
            yield _with_columns(
                batch,
                cell=table_idx * num_cells + _bucket_to_cell(buckets, num_cells),
                bucket=buckets,
            )


def _route_queries(
    batches: Iterator[pa.RecordBatch], tuning: Tuning, dimension: int, num_cells: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and target cell, listing the buckets to probe in that cell."""
    for batch in batches:
        for chunk in chunk_slices(
            np.full(batch.num_rows, tuning.probes * dimension), 8 * _ELEMENTS_PER_STEP
        ):
            queries = _to_matrix(batch["embedding"][chunk], dimension)
            for table_idx in range(len(tuning.tables.shifts)):
                buckets = tuning.tables.probes(queries, table_idx, tuning.probes)
                routing_keys = (
                    np.arange(len(queries))[:, None] * num_cells
                    + _bucket_to_cell(buckets, num_cells)
                ).ravel()
                unique_keys, counts = np.unique(routing_keys, return_counts=True)
                yield _with_columns(
                    batch[chunk].take(unique_keys // num_cells),
                    cell=table_idx * num_cells + unique_keys % num_cells,
                    buckets=to_list_array(
                        buckets.ravel()[np.argsort(routing_keys)], counts
                    ),
                )


def _search_tile(
    entries: pa.Table, probes: pa.Table, k: int, dimension: int
) -> pa.Table:
    """Return each query's top ``k`` vectors from the buckets that it probes."""
    vec_ids, vectors = entries["vec_id"].to_numpy(), _to_matrix(
        entries["embedding"], dimension
    )
    entry_idx = _limit_duplicate_vectors(vec_ids, vectors, k + 1)
    entry_idx = entry_idx[np.argsort(entries["bucket"].to_numpy()[entry_idx])]
    vec_ids, vectors = vec_ids[entry_idx], vectors[entry_idx]
    buckets, bucket_sizes = np.unique(
        entries["bucket"].to_numpy()[entry_idx], return_counts=True
    )

    query_ids = probes["vec_id"].to_numpy()
    queries = _to_matrix(probes["embedding"], dimension)
    probe_buckets = pc.list_flatten(probes["buckets"]).to_numpy()
    order = np.argsort(probe_buckets)
    probe_query_idx = pc.list_parent_indices(
        probes["buckets"].combine_chunks()
    ).to_numpy()[order]
    probe_ranges = zip(
        np.searchsorted(probe_buckets[order], buckets),
        np.searchsorted(probe_buckets[order], buckets, "right"),
    )

    # Matmul rounding depends on position, so use it only to prefilter within a tolerance, then rescore pairs uniformly.
    tolerances = (
        1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    )
    top_scores = np.full((len(queries), k), -np.inf)
    candidates = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for (vec_start, vec_end), (probe_start, probe_end) in zip(
        pairwise(offsets(bucket_sizes)), probe_ranges
    ):
        step = max(1, _ELEMENTS_PER_STEP // (vec_end - vec_start))
        for start in range(probe_start, probe_end, step):
            query_idx = probe_query_idx[start : min(start + step, probe_end)]
            scores = queries[query_idx] @ vectors[vec_start:vec_end].T
            scores[query_ids[query_idx, None] == vec_ids[vec_start:vec_end]] = -np.inf
            top_scores[query_idx] = np.partition(
                np.hstack([top_scores[query_idx], scores]), -k, axis=1
            )[:, -k:]
            rows, columns = (
                scores > (top_scores[query_idx, 0] - tolerances[query_idx])[:, None]
            ).nonzero()
            candidates.append(
                (query_idx[rows], vec_start + columns, scores[rows, columns])
            )
    query_idx, vec_idx, scores = map(np.concatenate, zip(*candidates))
    above_cutoff = scores > top_scores[query_idx, 0] - tolerances[query_idx]
    query_idx, vec_idx = query_idx[above_cutoff], vec_idx[above_cutoff]
    chunks = chunk_slices(np.full(len(query_idx), dimension), _ELEMENTS_PER_STEP // 8)
    scores = np.concatenate(
        [
            [],
            *(
                (queries[query_idx[chunk]] * vectors[vec_idx[chunk]]).sum(axis=1)
                for chunk in chunks
            ),
        ]
    )

    top_k, _ = _top_k_pairs(
        _ScoredPairs(query_ids[query_idx], vec_ids[vec_idx], scores), k
    )
    unique_ids, counts = np.unique(top_k.query_id, return_counts=True)
    return pa.table(
        {
            "query_id": unique_ids,
            "vec_ids": to_list_array(top_k.vec_id, counts),
            "scores": to_list_array(top_k.score, counts),
        }
    )


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge candidate lists sorted by query, buffering only the last query's top ``k`` between batches."""
    pending = pa.RecordBatch.from_pylist(
        [],
        pa.schema(
            {
                "query_id": pa.int64(),
                "rank": pa.int32(),
                "vec_id": pa.int64(),
                "score": pa.float64(),
            }
        ),
    )
    for batch in batches:
        query_ids = batch["query_id"].take(batch["vec_ids"].value_parent_indices())
        new_pairs = _ScoredPairs(
            query_ids, batch["vec_ids"].flatten(), batch["scores"].flatten()
        )._asdict()
        top_k, ranks = _top_k_pairs(
            _ScoredPairs(
                *(
                    np.concatenate([pending[name], values])
                    for name, values in new_pairs.items()
                )
            ),
            k,
        )
        merged = pa.record_batch(
            [top_k.query_id, ranks, top_k.vec_id, top_k.score], schema=pending.schema
        )
        last_query_start = merged.num_rows - int(ranks[-1])
        yield merged[:last_query_start]
        pending = merged[last_query_start:]
    yield pending


def _top_k_pairs(pairs: _ScoredPairs, k: int) -> tuple[_ScoredPairs, np.ndarray]:
    """Return each query's top ``k`` distinct pairs and their ranks, sorted by query and rank."""
    order = np.lexsort([pairs.vec_id, -pairs.score, pairs.query_id])
    order = order[_differs_from_previous(*(values[order] for values in pairs))]
    ranks = _ranks_in_runs(pairs.query_id[order])
    return _ScoredPairs(*(values[order[ranks <= k]] for values in pairs)), ranks[
        ranks <= k
    ].astype(np.int32)


def _limit_duplicate_vectors(
    vec_ids: np.ndarray, vectors: np.ndarray, limit: int
) -> np.ndarray:
    """Return the row indices of the ``limit`` smallest ids per distinct vector; the rest always lose the tie-break."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort([vec_ids, group_ids])
    order = order[_differs_from_previous(vec_ids[order], group_ids[order])]
    return order[_ranks_in_runs(group_ids[order]) <= limit]


def _differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return differs


def _ranks_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    _, counts = np.unique(sorted_values, return_counts=True)
    return concat_ranges(np.ones_like(counts), counts)


def _bucket_to_cell(buckets: np.ndarray, num_cells: int) -> np.ndarray:
    return (buckets >> 16) % num_cells


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    matrix = np.zeros((len(embeddings), dimension))
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix[np.arange(dimension) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix


def _with_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)
