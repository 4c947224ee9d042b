"""Detect and redact PII: e-mail and IP addresses, and card, phone, bank account and social security numbers.

Strict patterns with validation find the unambiguous matches. Loose generators produce many more, overlapping candidate
spans. Boosted trees score these on format and context, and a calibrated threshold per kind decides which of them are
also redacted.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, pmod, xxhash64

from tallyhouse.llm.batches import map_text_chunks, sanitize_text
from tallyhouse.llm.boosting import FEATURE_VALUES, BoostedTrees, fit_boosted_trees
from tallyhouse.llm.calibration import calibrate_thresholds
from tallyhouse.llm.pii_examples import SPANS_TYPE, SPANS_ARROW_TYPE
from tallyhouse.llm.pii_spans import (
    KINDS,
    Features,
    Span,
    find_candidate_spans,
    certain_spans,
    features,
)
from tallyhouse.llm.rows import unique_column_name
from tallyhouse.operators.lineage import checkpoint_as_table

DEFAULT_THRESHOLD = 0.8

_CANDIDATES_PER_STEP = 4096


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree model that scores candidate spans, with a score threshold for each kind of PII."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    def find(self, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        """Return (strict spans, all spans) for each text, both sorted by kind and then by start offset."""
        accepted = [[] for _ in texts]
        candidates = (
            (text_idx, span)
            for text_idx, text in enumerate(texts)
            for span in find_candidate_spans(text)
        )
        for chunk in batched(candidates, _CANDIDATES_PER_STEP):
            scores = self.trees.probabilities(
                _to_feature_matrix(
                    [features(texts[text_idx], span) for text_idx, span in chunk]
                )
            )
            for (text_idx, span), score in zip(chunk, scores):
                if score >= self.thresholds.get(span.kind, DEFAULT_THRESHOLD):
                    accepted[text_idx].append((score, span))
        return [
            _select_spans(text, scored_spans)
            for text, scored_spans in zip(texts, accepted)
        ]


def fit_detector(
    annotated_df: DataFrame,
    max_examples: int = 20_000,
    false_positive_cost: float = 3.0,
) -> PiiDetector:
    """Train a detector on ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``); null means no spans.

    The trees are trained on at most ``max_examples`` distinct candidates from three quarters of the texts. Thresholds
    are calibrated on all candidates from the held-out quarter, with a false positive costing ``false_positive_cost``
    times as much as a false negative. With no annotations, the detector finds only strict matches.
    """
    for_calibration = pmod(xxhash64("text"), 4) == 0
    candidates_df, _ = checkpoint_as_table(
        annotated_df.select(
            sanitize_text().alias("text"),
            "spans",
            for_calibration.alias("for_calibration"),
        ).mapInArrow(
            _labelled_candidates,
            "group string, features array<bigint>, label boolean, for_calibration boolean",
        )
    )
    train_df = (
        candidates_df.filter("NOT for_calibration")
        .select("features", "label")
        .distinct()
    )
    sample = (
        train_df.orderBy(xxhash64("features", "label")).limit(max_examples).toArrow()
    )
    trees = fit_boosted_trees(
        _to_feature_matrix(sample["features"].to_pylist()), sample["label"].to_numpy()
    )

    def score_candidates(feature_rows: pa.Array) -> pa.Array:
        return pa.array(
            trees.probabilities(_to_feature_matrix(feature_rows.to_pylist()))
        )

    score_udf = arrow_udf(score_candidates, "double").asNondeterministic()
    scored_df = candidates_df.filter("for_calibration").withColumn(
        "score", score_udf("features")
    )
    return PiiDetector(
        trees,
        dict(
            calibrate_thresholds(
                scored_df, DEFAULT_THRESHOLD, false_positive_cost
            ).collect()
        ),
    )


def find_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add the arrays ``certain_spans`` (strict matches) and ``spans`` (strict matches plus model detections).

    Both are empty for null or empty text.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            detector.find(texts.to_pylist()),
            pa.struct({"certain": SPANS_ARROW_TYPE, "all": SPANS_ARROW_TYPE}),
        )

    temp_col = unique_column_name(docs, "found")
    detected_df = docs.withColumn(
        temp_col,
        map_text_chunks(
            detect_spans,
            sanitize_text(),
            f"struct<certain {SPANS_TYPE}, all {SPANS_TYPE}>",
        ),
    )
    return detected_df.withColumns(
        {"certain_spans": col(temp_col)["certain"], "spans": col(temp_col)["all"]}
    ).drop(temp_col)


def redact_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``, merging any overlaps.

    Text without PII is left unchanged, and null stays null.
    """

    def redact(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        detections = zip(texts, detector.find(texts))
        return pa.array(
            [
                _redact_spans(text, spans) if spans else None
                for text, (_, spans) in detections
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", coalesce(map_text_chunks(redact, sanitize_text(), "string"), "text")
    )


def _labelled_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def label_candidates(row: dict) -> Iterator[tuple]:
        true_spans = {
            Span(span["kind"], span["start"], span["end"])
            for span in row["spans"] or ()
            if span
        }
        for span in find_candidate_spans(row["text"]):
            yield span.kind, list(
                map(int, features(row["text"], span))
            ), span in true_spans, row["for_calibration"]

    labelled = (
        candidate
        for batch in batches
        for row in batch.to_pylist()
        for candidate in label_candidates(row)
    )
    for chunk in batched(labelled, _CANDIDATES_PER_STEP):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk))),
            ["group", "features", "label", "for_calibration"],
        )


def _to_feature_matrix(feature_rows: list) -> np.ndarray:
    return (
        np.array(feature_rows, np.int64)
        .reshape(-1, len(Features._fields))
        .clip(0, FEATURE_VALUES - 1)
    )


def _select_spans(
    text: str, scored_spans: list[tuple[float, Span]]
) -> tuple[list[Span], list[Span]]:
    """Resolve overlapping candidates by length, then score, skipping any that start or end inside a strict span."""
    strict_spans = certain_spans(text)
    if not scored_spans:
        return strict_spans, strict_spans
    inside_strict = np.zeros(len(text) + 1, bool)
    covered = np.zeros(len(text), bool)
    spans = {}
    for span in strict_spans:
        inside_strict[span.start + 1 : span.end] = True
    for _, span in sorted(
        scored_spans, key=lambda pair: (pair[1].start - pair[1].end, -pair[0], pair[1])
    ):
        if not (
            inside_strict[span.start]
            or inside_strict[span.end]
            or covered[span.start : span.end].any()
        ):
            covered[span.start : span.end], spans[span.start, span.end] = True, span
    spans |= {(span.start, span.end): span for span in strict_spans}
    return strict_spans, sorted(
        spans.values(), key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
