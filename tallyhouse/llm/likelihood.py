"""Document likelihood under a subword unigram model, marginalised over all segmentations.

Text is ASCII-lowercased and split on ASCII whitespace; its tokens are these words plus an end-of-text token. No piece
spans two words, so a document's marginal probability is the product of its tokens' marginals.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    log10,
    log2,
    octet_length,
    posexplode,
)

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.llm.batches import (
    sum_partition_vectors,
    to_list_array,
    text_chunks,
    sanitize_text,
)
from tallyhouse.llm.lattice import END, SegmentationLattice, Vocabulary
from tallyhouse.llm.rows import row_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.lineage import checkpoint_as_table

_CHUNK_BYTES = 8 << 20
_MAX_COMMON_WORD_LENGTH = 32
_PARTIAL_SCORES_SCHEMA = (
    "key struct<id bigint, text_hash bigint>, n_tokens bigint, n_known bigint, log_counts double, score double,"
    " rare array<string>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A scored subword vocabulary, the ``count`` of each training ``word``, and total and distinct token counts."""

    vocabulary: Vocabulary
    counts: DataFrame
    tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    passes: int = 2,
    prior_weight: float = 1000.0,
) -> LanguageModel:
    """Count the tokens in ``docs`` and adapt the vocabulary's scores to them by expectation maximisation.

    The set of pieces is fixed. If ``passes`` is 0 or ``docs`` is empty, the scores are also unchanged.
    """
    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        _count_tokens, "word string, count bigint"
    )
    counts, (n_tokens, n_distinct) = checkpoint_as_table(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        array(coalesce_zero(F.sum("count")), count("*")),
    )
    adapted = vocabulary
    for _ in range(passes):
        adapted = vocabulary.updated(
            _expected_piece_counts(counts, adapted), prior_weight
        )
    return LanguageModel(adapted, counts, n_tokens, n_distinct)


def score_documents(
    docs: DataFrame, model: LanguageModel, max_common_words: int = 500_000
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the log10 marginal probability of the text, and perplexity is per token. ``base_score`` is a baseline
    from a whole-word model with add-one smoothing, and ``n_known`` counts the tokens seen in training. A null or empty
    text contains only the end-of-text token.

    Up to ``max_common_words`` of the most frequent words of at most 32 bytes are sent to every task. Counts for the
    remaining words come from a join, which therefore has no hot keys.
    """
    common_words = _common_words(model, max_common_words)
    vocabulary = model.vocabulary
    partial_scores, _ = checkpoint_as_table(
        docs.select(row_key().alias("key"), sanitize_text().alias("text")).mapInArrow(
            lambda batches: _score_texts(batches, vocabulary, common_words),
            _PARTIAL_SCORES_SCHEMA,
        )
    )
    rare_words = partial_scores.select("key", posexplode("rare").alias("place", "word"))
    docs_per_key = count_if(col("place") == 0)
    rare_stats = (
        lookup_join(rare_words, model.counts.hint("shuffle_hash"), ["word"], "left")
        .groupBy("key")
        .agg(
            (count("count") / docs_per_key).cast("bigint").alias("rare_known"),
            (F.sum(log10(col("count") + 1)) / docs_per_key).alias("rare_log_counts"),
        )
    )
    log_total = col("n_tokens") * math.log10(model.tokens + model.distinct_tokens + 1)
    return lookup_join(partial_scores.drop("rare"), rare_stats, ["key"], "left").select(
        col("key.id").alias("doc_id"),
        "n_tokens",
        (col("n_known") + coalesce_zero(col("rare_known"))).alias("n_known"),
        (col("log_counts") + coalesce_zero(col("rare_log_counts")) - log_total).alias(
            "base_score"
        ),
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words and the index of each word's text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    return (
        words.filter(non_empty),
        word_lists.value_parent_indices().filter(non_empty).to_numpy(),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch["text"], _CHUNK_BYTES):
            words, _ = _split_words(batch["text"][chunk])
            yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])
        yield pa.record_batch({"word": [END], "count": [batch.num_rows]})


def _expected_piece_counts(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        lattice = SegmentationLattice(vocabulary)
        return (
            lattice.expected_uses(batch["word"], batch["count"].to_numpy())
            for batch in batches
        )

    return sum_partition_vectors(counts, count_pieces, len(vocabulary.pieces))


def _common_words(model: LanguageModel, limit: int) -> pa.Table:
    """Return ``word``, ``count`` and ``log_marginal`` for ``END`` and the top frequency buckets within ``limit``."""
    is_short = octet_length("word").between(1, _MAX_COMMON_WORD_LENGTH)
    bucket = floor(4 * log2("count"))
    min_bucket, remaining = math.inf, limit
    for bucket_id, n_words in sorted(
        model.counts.filter(is_short).groupBy(bucket).agg(count("*")).collect(),
        reverse=True,
    ):
        remaining -= n_words
        if remaining >= 0:
            min_bucket = bucket_id
    vocabulary = model.vocabulary

    def add_log_marginals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lattice = SegmentationLattice(vocabulary)
        for batch in batches:
            yield batch.append_column(
                "log_marginal", pa.array(lattice.log_marginals(batch["word"]))
            )

    selected = model.counts.filter(
        (is_short & (bucket >= min_bucket)) | (col("word") == END)
    )
    return (
        selected.mapInArrow(
            add_log_marginals, "word string, count bigint, log_marginal double"
        )
        .toArrow()
        .combine_chunks()
    )


def _score_texts(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, common_words: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Score each text with the lattice, sum the log counts of ``common_words``, and list the other words as rare."""
    lattice = SegmentationLattice(vocabulary)
    known_words = common_words["word"].combine_chunks()
    log_counts = np.log10(common_words["count"].to_numpy() + 1)
    log_marginals = common_words["log_marginal"].to_numpy()
    end_count = sum(common_words.filter(pc.field("word") == END)["count"].to_pylist())
    (end_marginal,) = lattice.log_marginals(pa.array([END]))
    for batch in batches:
        for chunk in text_chunks(batch["text"], _CHUNK_BYTES):
            (words, text_ids), n_texts = (
                _split_words(batch["text"][chunk]),
                chunk.stop - chunk.start,
            )
            word_ids = pc.index_in(words, known_words).fill_null(-1).to_numpy()
            is_rare = word_ids < 0
            rare_words = words.filter(is_rare)
            rare_text_ids = text_ids[is_rare]
            word_ids = word_ids[~is_rare]
            common_text_ids = text_ids[~is_rare]
            rare_encoded = rare_words.dictionary_encode()
            rare_marginals = lattice.log_marginals(rare_encoded.dictionary)[
                rare_encoded.indices.to_numpy()
            ]
            marginal = (
                np.bincount(common_text_ids, log_marginals[word_ids], n_texts)
                + end_marginal
            )
            yield pa.record_batch(
                {
                    "key": batch["key"][chunk],
                    "n_tokens": np.bincount(text_ids, minlength=n_texts) + 1,
                    "n_known": np.bincount(common_text_ids, minlength=n_texts)
                    + (end_count > 0),
                    "log_counts": np.bincount(
                        common_text_ids, log_counts[word_ids], n_texts
                    )
                    + math.log10(end_count + 1),
                    "score": (
                        marginal + np.bincount(rare_text_ids, rare_marginals, n_texts)
                    )
                    / math.log(10),
                    "rare": to_list_array(
                        rare_words, np.bincount(rare_text_ids, minlength=n_texts)
                    ),
                }
            )
