"""Language identification with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its typical n-grams. All filters use the same hash functions and are stored with
one bit per language in every slot, so a few lookups give the bitmask of all languages that contain an n-gram. The
predicted language is the one with the most hits after correcting for false positives.

N-grams are taken over the lowercased UTF-8 bytes, with ASCII digits and punctuation treated as spaces.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, when

from tallyhouse.llm.batches import map_text_chunks, text_chunks, sanitize_text
from tallyhouse.llm.bloom import mix_bits, hash_to_slots
from tallyhouse.llm.rows import unique_column_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.lineage import checkpoint_as_table

UNDETERMINED = "und"
GRAM_BYTES, HASHES = (3, 5), 3

_BITS_PER_GRAM = 8
_FEWEST_ADDRESS_BITS = 10
_MOST_LANGUAGES = 1024
_GRAMS_PER_LOOKUP = 1 << 18
_GRAMS_PER_COUNT = 1 << 22
_SPACE = ord(" ")
_LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced filters: ``masks[n // 8, slot]`` holds language n's bit; ``false_positives`` holds per-filter rates."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positives: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language, corrected for false positives."""
        address_bits = self.masks.shape[1].bit_length() - 1
        mask_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1
        ).astype(np.float64)
        hits = np.zeros((len(texts), len(self.masks), 8))
        totals = np.zeros((len(texts), 1))
        for ngrams, text_ids in _iter_ngrams(texts, _GRAMS_PER_LOOKUP):
            keys = mix_bits(ngrams)
            slots_per_hash = [
                hash_to_slots(keys, hash_index, address_bits)
                for hash_index in range(HASHES)
            ]
            for byte_index, masks in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce(
                    [masks[slots] for slots in slots_per_hash]
                )
                mask_counts = np.bincount(
                    256 * text_ids + hit_masks, None, 256 * len(texts)
                ).reshape(-1, 256)
                hits[:, byte_index] += mask_counts @ mask_bits
            totals[:, 0] += np.bincount(text_ids, None, len(texts))
        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            totals, 1
        )
        return np.maximum(hit_rates - self.false_positives, 0) / (
            1 - self.false_positives
        )


def fit_language_filters(
    docs: DataFrame, min_share: float = 2e-6, dominance: float = 0.2
) -> LanguageFilters:
    """Build filters for up to 1,024 languages from the n-gram counts of texts with a non-null ``lang``.

    A language's filter includes n-grams whose relative frequency is at least ``min_share``, which bounds the filter
    size, and at least ``dominance`` times that in any other language, which excludes foreign-language quotations.
    """
    labelled = docs.dropna(subset=["lang"]).select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram bigint, count bigint"
    )
    counts, _ = checkpoint_as_table(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    totals, (n_languages, max_ngrams) = checkpoint_as_table(
        counts.groupBy("lang").agg(
            F.sum("count").alias("total"), count("*").alias("grams")
        ),
        array(count("*"), F.max("grams")),
    )
    if n_languages > _MOST_LANGUAGES:
        raise ValueError(
            f"the column lang has {n_languages} values, of which at most {_MOST_LANGUAGES} are allowed"
        )
    required_bits = _BITS_PER_GRAM * min(max_ngrams or 1, 1 / min_share)
    address_bits = max(_FEWEST_ADDRESS_BITS, math.ceil(math.log2(required_bits)))

    def build_bit_slice(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(1 << address_bits, bool)
        keys = mix_bits(ngrams["gram"].to_numpy().view(np.uint64))
        for hash_index in range(HASHES):
            bits[hash_to_slots(keys, hash_index, address_bits)] = True
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    slices = (
        lookup_join(counts, totals, ["lang"])
        .select("lang", "gram", (col("count") / col("total")).alias("share"))
        .filter(col("share") >= min_share)
        .withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
        .filter(col("share") >= dominance * col("highest"))
        .groupBy("lang")
        .applyInArrow(build_bit_slice, "lang string, bits binary")
    )
    return _pack_language_filters(dict(sorted(slices.collect())), address_bits)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred``, predicted from the full text, and ``score``, its hit rate normalised across all languages.

    Ties are broken by language name, and the score is 0 if no n-gram matches. Texts that are null or contain no
    letters get ``und`` with score 0, as do all texts if ``filters`` has no languages.
    """
    if not filters.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

    def predict(texts: pa.Array) -> pa.Array:
        shares = filters.shares(texts)
        score = shares.max(axis=1) / np.maximum(
            shares.sum(axis=1), np.finfo(float).tiny
        )
        return pa.StructArray.from_arrays(
            [pa.array(filters.languages).take(shares.argmax(axis=1)), score],
            ["lang", "score"],
        )

    temp_col = unique_column_name(docs, "identified")
    has_letter = col("text").rlike(r"\p{L}")
    output_cols = {
        "lang_pred": when(has_letter, col(temp_col)["lang"]).otherwise(UNDETERMINED),
        "score": when(has_letter, col(temp_col)["score"]).otherwise(0.0),
    }
    predictions = docs.withColumn(
        temp_col,
        map_text_chunks(predict, sanitize_text(), "struct<lang string, score double>"),
    )
    return predictions.withColumns(output_cols).drop(temp_col)


def _pack_language_filters(
    slices: dict[str, bytes], address_bits: int
) -> LanguageFilters:
    masks = np.zeros((math.ceil(len(slices) / 8), 1 << address_bits), np.uint8)
    fp_rates = np.zeros(len(slices))
    for lang_index, packed in enumerate(slices.values()):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        masks[lang_index // 8] |= bits << (7 - lang_index % 8)
        fp_rates[lang_index] = bits.mean() ** HASHES
    return LanguageFilters(tuple(slices), masks, fp_rates)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in text_chunks(texts, _GRAMS_PER_COUNT):
                for ngrams, _ in _iter_ngrams(texts[chunk], _GRAMS_PER_COUNT):
                    distinct, counts = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(counts)),
                            "gram": distinct,
                            "count": counts,
                        }
                    )


def _iter_ngrams(
    texts: pa.Array, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield integer-packed n-grams and the index of each one's text, in chunks of up to ``chunk_size``."""
    padded = [
        b" %b " % text for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    ]
    chars = _LETTER_OR_SPACE[np.frombuffer(b"".join(padded), np.uint8)]
    text_ids = np.repeat(np.arange(len(padded), dtype=np.int32), list(map(len, padded)))
    is_repeated_space = np.concatenate(
        [
            [False],
            (chars[1:] == _SPACE)
            & (chars[:-1] == _SPACE)
            & (text_ids[1:] == text_ids[:-1]),
        ]
    )
    chars = chars[~is_repeated_space]
    text_ids = text_ids[~is_repeated_space]
    byte_windows = np.ndarray(
        len(chars), "<u8", np.append(chars, np.zeros(8, np.uint8)), strides=1
    )
    for size in GRAM_BYTES:
        within_text = text_ids[: 1 - size] == text_ids[size - 1 :]
        for start in range(0, len(within_text), chunk_size):
            chunk = slice(start, min(start + chunk_size, len(within_text)))
            yield byte_windows[chunk][within_text[chunk]] & (
                1 << 8 * size
            ) - 1, text_ids[chunk][within_text[chunk]]
