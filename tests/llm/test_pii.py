"""Test PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.boosting import fit_boosted_trees
from tallyhouse.llm.pii import find_personal_data, fit_detector, redact_personal_data
from tallyhouse.llm.pii_examples import generate_examples
from tallyhouse.llm.pii_spans import certain_spans
from tallyhouse.sources.tables import read_table
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows


def passes_luhn(digits):
    return (
        sum(
            int(d) if n % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)]
            for n, d in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def reference_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_examples(spark))


def test_strict_spans_match_reference_on_random_text():
    rng = random.Random(0)
    fragments = [
        *"@..  -+()_é٣a",
        "a@b.c",
        "1.2.",
        "0255",
        "256",
        "4111 1111",
        "11111111",
        "+1 555",
        "7",
    ]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(20_000)]
    assert {
        span[0] for text in texts for span in reference_spans(text)
    } == REFERENCE_RULES.keys()
    assert [certain_spans(text) for text in texts] == [
        reference_spans(text) for text in texts
    ]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 10, (2000, 4))
    labels = (features[:, 0] > 6) ^ (features[:, 2] > 2)
    model = fit_boosted_trees(features[:1000], labels[:1000], trees=20, depth=3)
    assert ((model.probabilities(features[1000:]) > 0.5) == labels[1000:]).all()


def test_precision_and_recall_on_held_out_sentences(spark, detector):
    held_out_df = generate_examples(spark, 1500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = find_personal_data(held_out_df, detector).collect()
    true_spans, predicted_spans, strict_spans = (
        {(row.text, span) for row in rows for span in row[name]}
        for name in ("truth", "spans", "certain_spans")
    )
    assert strict_spans <= predicted_spans and len(
        strict_spans & true_spans
    ) < 0.5 * len(true_spans)
    assert len(predicted_spans & true_spans) >= 0.95 * max(
        len(true_spans), len(predicted_spans)
    )


def test_redaction_depends_on_format_and_context(spark, detector):
    redactions = {
        "😀 write to ann.lee@example.com.": "😀 write to [EMAIL].",
        "or ann [at] example [dot] org now": "or [EMAIL] now",
        "from 192.0.2.7 and 2001:db8::7:1": "from [IP] and [IP]",
        "paid 4111 1111 1111 1111 today": "paid [CARD] today",
        "Call 2025550143 today": "Call [PHONE] today",
        "at (202) 555-0143, daily": "at [PHONE], daily",
        "so +1 (202) 555-0143 192.0.2.200 it": "so [PHONE] [IP] it",
        "to GB82 WEST 1234 5698 7654 32 please": "to [IBAN] please",
        "x" * 300_000 + " a@example.org": "x" * 300_000 + " [EMAIL]",
    }
    unchanged = [
        "Order 2025550143 today",
        "on 2024-03-10 at 12:30:45",
        "Version 2.0. of 1 250 000",
        "7" * 100_000,
    ]
    redacted_df = redact_personal_data(
        make_documents(spark, [*redactions, *unchanged]), detector
    )
    assert_rows(
        redacted_df.select("doc_id", "text"),
        enumerate([*redactions.values(), *unchanged]),
    )


def test_edge_case_rows_without_pii_are_unchanged(spark, detector):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    assert_rows(redact_personal_data(docs, detector), docs)
    assert_rows(
        find_personal_data(docs, detector), [(*row, [], []) for row in docs.collect()]
    )


def test_untrained_detector_finds_only_strict_spans(spark):
    untrained_detector = fit_detector(generate_examples(spark, 0))
    assert untrained_detector.find(["call 202-555-0143 or a@b.c"]) == [
        ([("email", 21, 26)],) * 2
    ]


def test_query_counts_and_hashes_strict_spans(spark, sample):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample).collect()
    }
    for doc_id, text in (
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    ):
        spans = reference_spans(text)
        serialized_spans, counts = [
            ":".join(map(str, span)) for span in spans
        ], Counter(span[0] for span in spans)
        assert rows_by_id[doc_id][1:6] == (
            *(counts[pii_type] for pii_type in REFERENCE_RULES),
            sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(rows_by_id[doc_id].spans.split(","))
