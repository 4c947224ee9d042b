"""Bloom filters over 64-bit keys."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallyhouse.llm.rows import unique_column_name

_MULTIPLIERS = np.random.default_rng(2).integers(0, 2**64, 6, np.uint64) | 1
_BITS_PER_KEY = 64
_FEWEST_ADDRESS_BITS = 16
_MOST_ADDRESS_BITS = 29
_MAX_BLOCKS = 1 << 20


def mix_bits(keys: np.ndarray) -> np.ndarray:
    """Mix structured keys, such as packed characters, across all 64 bits without introducing collisions."""
    mixed = keys * _MULTIPLIERS[-1]
    return mixed ^ mixed >> 32


def hash_to_slots(keys: np.ndarray, hash_index: int, address_bits: int) -> np.ndarray:
    """Map already mixed keys to ``2 ** address_bits`` slots using one of six hash functions."""
    return (keys * _MULTIPLIERS[hash_index] >> (64 - address_bits)).view(np.int64)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of hashes that allows false positives but no false negatives."""

    bits: np.ndarray
    address_bits: int

    def positions_in(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        positions = np.arange(len(keys))
        for hash_index in range(len(_MULTIPLIERS)):
            slot = hash_to_slots(keys, hash_index, self.address_bits)
            (hits,) = (self.bits[slot >> 6] >> (slot & 63) & 1).nonzero()
            keys, positions = keys[hits], positions[hits]
        return positions


def build_bloom_filter(hashes: DataFrame, expected_count: int) -> BloomFilter:
    """Build a Bloom filter from a column of hashes. Size is capped at 64 MB, at the cost of more false positives."""
    required_address_bits = math.ceil(math.log2(_BITS_PER_KEY * max(expected_count, 1)))
    address_bits = min(
        max(required_address_bits, _FEWEST_ADDRESS_BITS), _MOST_ADDRESS_BITS
    )

    def compute_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hash_index in range(len(_MULTIPLIERS)):
                slot = hash_to_slots(
                    batch[0].to_numpy().view(np.uint64), hash_index, address_bits
                )
                yield pa.record_batch({"word": slot >> 6, "bits": 1 << (slot & 63)})

    words = (
        hashes.mapInArrow(compute_bitmasks, "word bigint, bits bigint")
        .groupBy("word")
        .agg(bit_or("bits"))
        .toArrow()
    )
    bits = np.zeros(1 << (address_bits - 6), np.int64)
    bits[words[0].to_numpy()] = words[1].to_numpy()
    return BloomFilter(bits, address_bits)


def bloom_semi_join(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` on ``key`` to the single column of ``keys`` without shuffling ``df``. May keep false positives.

    Uses a blocked Bloom filter of up to about a million 64-bit blocks, where each key sets three bits in one block.
    """

    def block_index(value: Column) -> Column:
        return pmod(xxhash64(value), _MAX_BLOCKS)

    def bitmask(value: Column) -> Column:
        bit1, bit2, bit3 = (
            call_function("shiftleft", lit(1).cast("bigint"), F.hash(value, lit(n)))
            for n in range(3)
        )
        return bit1.bitwiseOR(bit2).bitwiseOR(bit3)

    filter_col = unique_column_name(df, "filter")
    blocks = keys.groupBy(block_index(keys[0]).alias("block")).agg(
        bit_or(bitmask(keys[0])).alias("bits")
    )
    might_contain = (block_index(key) == col(filter_col)["block"]) & (
        col(filter_col)["bits"].bitwiseAND(bitmask(key)) == bitmask(key)
    )
    return df.join(
        broadcast(blocks.select(struct("*").alias(filter_col))),
        might_contain,
        "left_semi",
    )
