"""Build a training mix from raw documents: drop toxic, duplicate and contaminated ones, redact PII, and mix sources.

Each stage takes the previous stage's output and the directory containing ``documents``, ``labels`` and ``benchmark``.
All stages treat null text as empty, pass other columns through, and return an empty result for empty input.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, length, when

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.mixing import mix_documents, plan_mix
from tallyhouse.llm.pii import fit_detector, redact_personal_data
from tallyhouse.llm.pii_examples import generate_examples
from tallyhouse.llm.queries import SOURCE_WEIGHTS
from tallyhouse.llm.rows import unique_column_name
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity_model
from tallyhouse.operators.lineage import PassTable, releasing_tables
from tallyhouse.session import session_settings
from tallyhouse.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Tasks process text in 1 MiB chunks, so larger Arrow batches only increase off-heap memory usage.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def in_small_batches(stage: Stage) -> Stage:
    """Cap the session's Arrow batch size for a stage. The cap stays set for the later write; ``run`` resets it."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@in_small_batches
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. No-op unless both classes have examples."""
    labels = read_table(spark, sf_dir, "labels")
    return drop_toxic(docs, labels, fit_toxicity_model(docs, labels))


@in_small_batches
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest ID per cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


@in_small_batches
def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, either verbatim or with a few words substituted."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@in_small_batches
def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` where the text changed. No rows are dropped."""
    raw_col = unique_column_name(docs, "before")
    redacted = redact_personal_data(
        docs.withColumn(raw_col, col("text")), fit_detector(generate_examples(spark))
    )
    n_chars = when(col("text") != col(raw_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(raw_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input word count with source weights cycling 5, 2, 1, emitting up to three rows per document."""
    sources = array("source")
    return mix_documents(docs, sources, plan_mix(docs, sources, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each replaces the last Parquet checkpoint in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = PassTable()
    for _, stage in STAGES:
        with releasing_tables(), session_settings(spark, {BATCH_SETTING: BATCH_BYTES}):
            docs, _ = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs
