"""Process Arrow batches in bounded-size chunks and aggregate results across partitions."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 1 << 20

_BYTES_PER_ROW = 256
_WORD_BREAK = r"[^\pL\pM\pN]+|([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices, each totaling less than ``target_size`` plus the size of one item."""
    bounds = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *bounds.tolist(), len(sizes)])
        if stop > start
    )


def text_chunks(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Group non-null texts into contiguous slices of about ``target_bytes``, without splitting any text."""
    return chunk_slices(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW,
        target_bytes,
    )


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    bounds = offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build a ListArray from flat values and list lengths."""
    return pa.ListArray.from_arrays(offsets(counts).astype(np.int32), values)


def tokenize_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize texts, returning a flat array of words and the word count per text.

    A word is a lowercased alphanumeric sequence, or a single character from a script written without spaces.
    """
    split_texts = pc.ascii_split_whitespace(texts)
    # Dictionary-encode so that the expensive regex runs only once per distinct token.
    tokens = split_texts.flatten().dictionary_encode()
    parts = pc.ascii_split_whitespace(
        pc.replace_substring_regex(
            pc.utf8_lower(tokens.dictionary), _WORD_BREAK, r" \1 "
        )
    )
    is_non_empty = pc.not_equal(parts.flatten(), "")
    word_counts = np.bincount(
        parts.value_parent_indices().filter(is_non_empty).to_numpy(), None, len(parts)
    )
    indices = tokens.indices.to_numpy()
    words = pa.DictionaryArray.from_arrays(
        concat_ranges(offsets(word_counts)[indices], word_counts[indices]),
        parts.flatten().filter(is_non_empty),
    )
    return words, np.diff(offsets(word_counts[indices])[split_texts.offsets.to_numpy()])


def hash_words(
    words: pa.DictionaryArray, prefix_length: int | None = None
) -> np.ndarray:
    """Return a 64-bit hash of each word, or of its first ``prefix_length`` characters."""
    vocabulary = (
        pc.utf8_slice_codeunits(words.dictionary, 0, prefix_length)
        if prefix_length
        else words.dictionary
    )
    encoded = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))[
        words.indices.to_numpy()
    ]


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that Python can always decode the text."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array], texts: Column, result_type: str
) -> Column:
    """Apply ``func`` to chunks of ``texts`` in an Arrow UDF. ``texts`` must not contain nulls."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch[chunk]) for chunk in text_chunks(batch)])

    # Mark the UDF as nondeterministic so that filtering on its result does not evaluate it twice.
    return arrow_udf(process_batch, result_type).asNondeterministic()(texts)


def sum_partition_vectors(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Apply ``func`` to each partition of ``df`` and sum the resulting vectors of length ``size``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(func(batches), np.zeros(size))
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"slot": nonzero_indices, "value": total[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(aggregate_partition, "slot bigint, value double")
    sums = partial_sums.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["slot"].to_numpy(), sums["value"].to_numpy(), size).astype(
        np.float64
    )
