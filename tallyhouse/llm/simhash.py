"""Near-duplicate document detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from tallyhouse.llm.batches import map_text_chunks
from tallyhouse.llm.pigeonhole import link_similar_fingerprints
from tallyhouse.llm.rows import row_key, unique_column_name, drop_rejected_rows
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.lineage import checkpoint_as_table
from tallyhouse.operators.ordered import first_per_key

SHINGLE_WORDS, MAX_DISTANCE, HASH_SEED = 4, 4, 42


def simhash(text: Column | str = "text", shingle_size: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Words in a shingle are joined by a space, and duplicate
    shingles count each time. A text shorter than ``shingle_size`` words forms a single shingle. Null or blank text has
    fingerprint 0.
    """
    encoded = coalesce(text, lit("")).cast("binary")
    return map_text_chunks(
        lambda texts: _compute_fingerprints(texts, shingle_size), encoded, "bigint"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for each row.

    Groups are the connected components formed by linking fingerprints that differ in at most ``max_distance`` bits.
    ``component_id`` is the group's smallest id, and is null only if all its ids are. Blank texts also form a group.
    """
    return _compute_groups(docs, shingle_size, max_distance).select(
        col("key.id").alias("doc_id"),
        "fingerprint",
        col("first.id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest ``doc_id``, nulls last."""
    duplicate_keys, tied_key_count = checkpoint_as_table(
        _compute_groups(docs, shingle_size, max_distance)
        .filter("group_size > 1")
        .groupBy("key")
        .agg(F.max(col("key") == col("first")).alias("stays"), count("*").alias("rows"))
        .filter("NOT stays OR rows > 1"),
        count_if("stays"),
    )
    deduplicated = drop_rejected_rows(docs, duplicate_keys)
    if not tied_key_count:
        return deduplicated
    key = unique_column_name(docs, "key")
    rank = unique_column_name(docs, "rank")
    tied_rows = docs.join(
        duplicate_keys.filter("stays").select(col("key").alias(key)),
        row_key() == col(key),
    )
    # Use the remaining columns to break ties between rows with the same id and text.
    ranked = tied_rows.withColumn(rank, to_json(struct(expr("* EXCEPT (text)"))))
    return deduplicated.union(
        first_per_key(ranked, [key], [rank], 1, rank).drop(key, rank)
    )


def _compute_groups(docs: DataFrame, shingle_size: int, max_distance: int) -> DataFrame:
    """Return each row's ``key`` and its group's canonical key, ``first``. Only distinct fingerprints are searched."""
    fingerprints, _ = checkpoint_as_table(
        docs.select(
            row_key().alias("key"), simhash("text", shingle_size).alias("fingerprint")
        )
    )
    sort_key = struct(isnull("key.id").alias("has_no_id"), "key")
    vertices, vertex_count = checkpoint_as_table(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("copies")
        )
    )
    edges, _ = checkpoint_as_table(
        link_similar_fingerprints(
            vertices.select("fingerprint"), vertex_count, max_distance
        )
    )
    roots = connected_components(edges).toDF("fingerprint", "root")

    def with_root(df: DataFrame) -> DataFrame:
        return lookup_join(df, roots, ["fingerprint"], "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )

    groups = (
        with_root(vertices)
        .groupBy("root")
        .agg(F.min("first")["key"].alias("first"), F.sum("copies").alias("group_size"))
    )
    return lookup_join(with_root(fingerprints), groups, ["root"])


def _compute_fingerprints(texts: pa.Array, shingle_size: int) -> pa.Array:
    hashes = [
        _shingle_hashes(text.lower().split(), shingle_size)
        for text in texts.to_pylist()
    ]
    counts = np.array([len(text_hashes) for text_hashes in hashes])
    # Building a histogram per byte takes 8 passes, versus 64 to count each bit separately.
    bin_offsets = np.repeat(256 * np.arange(len(counts)), counts)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, None, 256 * len(counts)).reshape(-1, 256)
        @ byte_to_bits
        for byte_values in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > counts[:, None]).view(np.int64)
    )


def _shingle_hashes(words: list[bytes], shingle_size: int) -> np.ndarray:
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_size, len(words))))),
    )
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
