"""Score documents for toxicity with a convolutional classifier and filter them using per-language thresholds.

The labels table has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are ignored, and a document with
multiple labels is toxic if any is positive. Scores depend only on the text; empty and null texts are also scored.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from tallyhouse.llm.batches import (
    to_list_array,
    map_text_chunks,
    text_chunks,
    sanitize_text,
)
from tallyhouse.llm.bloom import bloom_semi_join
from tallyhouse.llm.calibration import calibrate_thresholds
from tallyhouse.llm.rows import row_key, unique_column_name
from tallyhouse.llm.text_cnn import (
    NetworkSettings,
    TextNetwork,
    encode_words,
    train_network,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.lineage import checkpoint_as_table
from tallyhouse.sources.tables import create_local_dataframe

DEFAULT_THRESHOLD = 0.7


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    max_examples: int = 20_000,
    max_bytes: int = 48 << 20,
) -> TextNetwork:
    """Train on a seeded sample of distinct, untruncated labelled texts, capped by ``max_examples`` and ``max_bytes``."""
    sampled_rows = (
        _join_labels(
            docs,
            labels,
            row_key().alias("key"),
            octet_length(sanitize_text()).alias("bytes"),
        )
        .groupBy("key.text_hash")
        .agg(F.min("key.id"), F.max("label"), F.max("bytes").alias("bytes"))
        .filter(col("bytes") <= max_bytes)
        .orderBy(xxhash64(lit(settings.seed), "text_hash"))
        .take(max_examples)
    )
    cumulative_bytes = accumulate(row["bytes"] for row in sampled_rows)
    sample = create_local_dataframe(
        docs.sparkSession,
        "key struct<id bigint, text_hash bigint>, label boolean",
        [
            ((id_, text_hash), label)
            for (text_hash, id_, label, _), total in zip(sampled_rows, cumulative_bytes)
            if total <= max_bytes
        ],
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                hashes, counts = encode_words(batch["text"][chunk])
                yield batch[chunk].drop_columns("text").append_column(
                    "words", to_list_array(hashes.ravel(), 2 * counts)
                )

    examples, _ = checkpoint_as_table(
        docs.select(row_key().alias("key"), "text")
        .join(broadcast(sample), "key")
        .select("key.text_hash", "label", sanitize_text().alias("text"))
        .mapInArrow(encode, "text_hash bigint, label boolean, words array<int>")
        .dropDuplicates(["text_hash"])
    )
    examples = examples.toArrow()
    order = np.argsort(examples["text_hash"].to_numpy())
    encoded_texts = [
        hashes.values.to_numpy().reshape(-1, 2) for hashes in examples["words"]
    ]
    return train_network(
        [encoded_texts[index] for index in order],
        examples["label"].to_numpy()[order],
        settings,
    )


def toxicity_score(model: TextNetwork, text: Column | str = "text") -> Column:
    """Return the probability that a text is toxic, scored without truncation."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(*encode_words(texts)))

    return map_text_chunks(score, sanitize_text(text), "double")


def toxicity_report(
    docs: DataFrame, labels: DataFrame, model: TextNetwork
) -> DataFrame:
    """Return ``doc_id``, ``score``, the per-language ``threshold`` and a ``rejected`` flag for each row.

    Each threshold minimises errors on all labelled documents in its language; a null ``lang`` is its own group. It
    defaults to 0.7 if either class has fewer than five examples. Held-out labels give the best estimate.
    """
    scored = _with_score_and_threshold(
        docs.select("doc_id", "text", "lang"), labels, model, "verdict"
    )
    return scored.select("doc_id", "verdict.*").withColumn(
        "rejected", col("score") >= col("threshold")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, model: TextNetwork) -> DataFrame:
    """Filter out the rows that ``toxicity_report`` rejects, without shuffling the documents."""
    col_name = unique_column_name(docs, "verdict")
    return (
        _with_score_and_threshold(docs, labels, model, col_name)
        .filter(col(col_name)["score"] < col(col_name)["threshold"])
        .drop(col_name)
    )


def _with_score_and_threshold(
    docs: DataFrame, labels: DataFrame, model: TextNetwork, col_name: str
) -> DataFrame:
    language = coalesce("lang", lit(""))
    score = toxicity_score(model).alias("score")
    calibrated = calibrate_thresholds(
        _join_labels(docs, labels, language.alias("group"), score), DEFAULT_THRESHOLD
    )
    thresholds, _ = checkpoint_as_table(calibrated.select(struct("*").alias(col_name)))
    threshold = coalesce(col(col_name)["threshold"], lit(DEFAULT_THRESHOLD)).alias(
        "threshold"
    )
    return docs.join(thresholds, language == col(col_name)["group"], "left").withColumn(
        col_name, struct(score, threshold)
    )


def _join_labels(docs: DataFrame, labels: DataFrame, *columns: Column) -> DataFrame:
    """Return ``columns`` and ``label`` for labelled documents, using a Bloom filter to prune rows before the join."""
    doc_id = col("doc_id").cast("bigint")
    is_toxic = F.max(col("toxic").cast("boolean")).alias("label")
    doc_labels = labels.groupBy(doc_id.alias("id")).agg(is_toxic).dropna()
    candidates = bloom_semi_join(docs, doc_id, labels.select(doc_id))
    return lookup_join(
        candidates.select(doc_id.alias("id"), *columns), doc_labels, ["id"]
    )
