"""Benchmark contamination detection using spaced seeds (Ma et al., 2002), tolerant of word substitutions.

A mask selects word positions within a short window, and the selected words are hashed to a seed. A seed shared by a
document and a benchmark item aligns the two texts, and their words are then compared along that alignment.
Words are case-insensitive runs of letters and digits.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
)

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.llm.batches import (
    to_list_array,
    offsets,
    tokenize_words,
    text_chunks,
    sanitize_text,
    hash_words,
)
from tallyhouse.llm.bloom import BloomFilter, build_bloom_filter
from tallyhouse.llm.rows import row_key, drop_rejected_rows
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.lineage import checkpoint_as_table, with_column_once

_SEEDED_SCHEMA = "key struct<id bigint, text_hash bigint>, words array<int>, seeds array<struct<seed bigint, place int>>"


@dataclass(frozen=True)
class OverlapRule:
    """Texts overlap if ``matches`` of ``window`` consecutive aligned words are equal.

    The default masks are lossless: for any 3 mismatches in 16 words, at least one mask avoids them all. An item with
    fewer than ``matches`` words must match in full, and an item shorter than every mask never matches.
    """

    window: int = 16
    matches: int = 13
    masks: tuple[str, ...] = (
        "1111111",
        "11101111",
        "1110010111",
        "101100100111",
        "110010100111",
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per span where a document overlaps a benchmark item (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, the ``start`` and exclusive ``end`` word offsets in the document,
    ``matched_words`` and ``substitutions``. Duplicate rows are reported once. Null and empty texts never match.
    """
    return _compute_overlaps(docs, benchmark, rule).selectExpr(
        "key.id AS doc_id", "item.id AS item_id", "* EXCEPT (key, item)"
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items`` overlapped and maximum ``matched_words``."""
    per_item = (
        _compute_overlaps(docs, benchmark, rule)
        .groupBy("key", "item")
        .agg(F.max("matched_words").alias("matched"))
    )
    per_doc = per_item.groupBy("key").agg(
        count("*").alias("n_items"), F.max("matched").alias("matched_words")
    )
    return lookup_join(
        docs.select(row_key().alias("key")), per_doc, ["key"], "left"
    ).select(
        col("key.id").alias("doc_id"),
        col("n_items").isNotNull().alias("contaminated"),
        *(
            coalesce_zero(col(name)).alias(name)
            for name in ("n_items", "matched_words")
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows that overlap any benchmark item. An empty benchmark drops nothing."""
    return drop_rejected_rows(docs, _compute_overlaps(docs, benchmark, rule))


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items, seed_count = checkpoint_as_table(
        _extract_seeds(benchmark.select("item_id", "text").distinct(), "item_id", rule),
        coalesce_zero(F.sum(size("seeds"))),
    )
    items = items.withColumnRenamed("key", "item")
    item_seeds = items.select(
        "item",
        size("words").alias("length"),
        inline("seeds").alias("seed", "item_place"),
    )
    # Prefilter seeds with a size-capped Bloom filter so few reach the join and the full corpus is never shuffled.
    seed_filter = build_bloom_filter(item_seeds.select("seed"), seed_count)
    candidates, _ = checkpoint_as_table(
        _extract_seeds(docs, "doc_id", rule, seed_filter)
    )

    alignments = (
        candidates.select("key", inline("seeds"))
        .join(item_seeds, "seed")
        .select(
            "key", "item", "length", (col("place") - col("item_place")).alias("shift")
        )
        .distinct()
    )
    start = greatest("shift", lit(0))
    passages = lookup_join(
        alignments, candidates.select("key", "words"), ["key"]
    ).select(
        "key",
        "item",
        "shift",
        F.slice("words", start + 1, col("length") + col("shift") - start).alias(
            "passage"
        ),
    )
    aligned = lookup_join(passages, items.select("item", "words"), ["item"])
    positions = sequence(start, start + size("passage") - 1)
    matches = F.filter(
        positions,
        lambda pos: get("passage", pos - start) == get("words", pos - col("shift")),
    )
    return _find_overlap_spans(
        with_column_once(aligned, "equal", matches), rule
    ).distinct()


def _find_overlap_spans(aligned: DataFrame, rule: OverlapRule) -> DataFrame:
    """Find the span from the first to the last window with enough matches, given the match positions in ``equal``."""
    offset = least(lit(rule.matches), size("words")) - 1
    window_starts = F.filter(
        "equal", lambda pos, index: get("equal", index + offset) - pos < rule.window
    )
    window_ends = F.filter(
        "equal", lambda pos, index: pos - get("equal", index - offset) < rule.window
    )
    bounds = struct(
        array_min(window_starts).alias("start"),
        (array_max(window_ends) + 1).alias("end"),
    )
    start = col("bounds.start")
    end = col("bounds.end")
    match_count = size(F.filter("equal", lambda pos: (pos >= start) & (pos < end)))
    return (
        with_column_once(aligned, "bounds", bounds)
        .filter(start.isNotNull())
        .select("key", "item", start, end, match_count.alias("matched_words"))
        .withColumn("substitutions", col("end") - col("start") - col("matched_words"))
    )


def _extract_seeds(
    df: DataFrame,
    id_column: str,
    rule: OverlapRule,
    seed_filter: BloomFilter | None = None,
) -> DataFrame:
    """Return each text's word hashes and the seeds that pass ``seed_filter``, dropping texts left with no seeds."""

    def extract_batch_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                words, counts = tokenize_words(batch["text"][chunk])
                hashes = hash_words(words)
                seeds = _spaced_seeds(hashes, counts, rule.masks, seed_filter)
                columns = {
                    "key": batch["key"][chunk],
                    "words": to_list_array(hashes.astype(np.int32), counts),
                    "seeds": seeds,
                }
                yield pa.record_batch(columns).filter(
                    seeds.value_lengths().to_numpy() > 0
                )

    return df.select(
        row_key(id_column).alias("key"), sanitize_text().alias("text")
    ).mapInArrow(extract_batch_seeds, _SEEDED_SCHEMA)


def _spaced_seeds(
    hashes: np.ndarray,
    counts: np.ndarray,
    masks: tuple[str, ...],
    seed_filter: BloomFilter | None,
) -> pa.ListArray:
    """Return each text's seeds and their positions, given the concatenated word hashes of several texts."""
    bounds = offsets(counts)
    all_seeds = []
    all_positions = []
    remaining_words = np.repeat(bounds[1:], counts) - np.arange(len(hashes))
    for mask_index, mask in enumerate(masks):
        multipliers = (
            np.random.default_rng(mask_index).integers(0, 2**64, len(mask), np.uint64)
            | 1
        )
        seeds = np.zeros(max(0, len(hashes) - len(mask) + 1), np.uint64)
        for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
            seeds += hashes[offset : offset + len(seeds)] * multipliers[offset]
        positions = (
            seed_filter.positions_in(seeds) if seed_filter else np.arange(len(seeds))
        )
        positions = positions[remaining_words[positions] >= len(mask)]
        all_seeds.append(seeds[positions].view(np.int64))
        all_positions.append(positions)
    positions = np.concatenate(all_positions)
    order = np.argsort(positions)
    text_ids = np.searchsorted(bounds, positions[order], "right") - 1
    fields = [
        np.concatenate(all_seeds)[order],
        (positions[order] - bounds[text_ids]).astype(np.int32),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["seed", "place"]),
        np.bincount(text_ids, None, len(counts)),
    )
