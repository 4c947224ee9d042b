"""Queries that run each corpus operator on full tables from a data folder, using production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    concat_ws,
    get,
    lit,
    lower,
    lpad,
    sha2,
    transform,
)

from tallyhouse.llm.decontamination import contamination_report
from tallyhouse.llm.language import fit_language_filters, identify_languages
from tallyhouse.llm.lattice import Vocabulary
from tallyhouse.llm.likelihood import fit_language_model, score_documents
from tallyhouse.llm.mixing import sample_documents, plan_mix
from tallyhouse.llm.neighbours import nearest_neighbours
from tallyhouse.llm.pii import find_personal_data, fit_detector
from tallyhouse.llm.pii_examples import generate_examples
from tallyhouse.llm.rows import in_fold
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.llm.toxicity import (
    DEFAULT_THRESHOLD,
    fit_toxicity_model,
    toxicity_report,
)
from tallyhouse.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    predict_missing_verdicts,
)
from tallyhouse.sources.tables import read_table, read_tables, create_local_dataframe

VOCABULARY_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def lattice_likelihood(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Score each document's likelihood under a subword model trained on six of seven folds.

    The vocabulary is read from ``tokenizer_folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(7, 2)
    vocab_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    model = fit_language_model(
        docs.filter(~held_out), Vocabulary.from_sentencepiece(vocab_path)
    )
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling 5, 2, 1 and at most three epochs each."""
    plan = plan_mix(
        read_table(spark, folder, "documents"), array("source"), SOURCE_WEIGHTS
    )
    sources = create_local_dataframe(
        spark,
        "pattern array<string>, source_size bigint, target double",
        [([source], size, plan.targets[source]) for source, size in plan.sizes.items()],
    )
    sampled_words = (col("size") * F.size("drawn_for")).alias("taken")
    sampled = sample_documents(plan.sized, col("pattern"), plan).join(
        broadcast(sources), "pattern"
    )
    return sampled.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        get("pattern", 0).alias("source"),
    )


def multiprobe_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), 20)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and how much each document overlaps the benchmark items."""
    return contamination_report(*read_tables(spark, folder, "documents", "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score toxicity with a model trained on two thirds of the labels, applying the 0.7 and per-language thresholds."""
    docs, labels = read_tables(spark, folder, "documents", "labels")
    held_out = in_fold(3, 1)
    train_labels = labels.filter(~held_out)
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    report = toxicity_report(docs, train_labels, fit_toxicity_model(docs, train_labels))
    return report.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its connected component at Hamming distance <= 4."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest of the strict matches, and a list of all detected spans."""
    detections = find_personal_data(
        read_table(spark, folder, "documents"), fit_detector(generate_examples(spark))
    )
    return detections.select(
        "doc_id",
        *(
            _count_kind("certain_spans", kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(_format_spans("certain_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by its longest matching rule, falling back to character models trained on matched pages."""
    verdicts = predict_missing_verdicts(
        apply_rules(read_table(spark, folder, "pages"), URL_RULES)
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "threshold"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language using filters trained on three of four folds."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def _format_spans(spans: str) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )
