"""Tests that compare language filters with exact n-gram sets and check accuracy on held-out documents."""

import random

import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.language import GRAM_BYTES, fit_language_filters, identify_languages
from tallyhouse.sources.tables import read_table
from tests.llm.corpus import make_documents, with_conflicting_columns
from tests.support import assert_rows

# Synthetic languages with different alphabets. There are more than eight, so the bitmask needs multiple bytes.
ALPHABETS = dict(
    zip(
        "abcdefghij",
        [
            "abcd",
            "cdef",
            "ghij",
            "ijkl",
            "mnop",
            "qrst",
            "uvwx",
            "yzéñ",
            "абвг",
            "日本語文",
        ],
    )
)


def make_sentence(language, seed, num_words=40):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=rng.randint(1, 6)))
        for _ in range(num_words)
    )


def extract_ngrams(text):
    padded = f" {text} ".encode()
    return [
        padded[start : start + size]
        for size in GRAM_BYTES
        for start in range(len(padded) - size + 1)
    ]


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (1, make_sentence(language, 0, 400), language, None, None)
        for language in ALPHABETS
    ] * 2
    rows += [
        (2, "abcd " * 99, None, None, None),
        (None, None, "a", None, None),
        (3, "", "silent", None, None),
    ]
    return fit_language_filters(
        with_conflicting_columns(make_documents(spark, rows)), dominance=0
    )


def test_corrected_match_rates_approximate_exact_rates(filters):
    text = " ".join(make_sentence(language, 1, 150) for language in "abcij")
    ngram_sets = [
        set(extract_ngrams(make_sentence(language, 0, 400))) for language in ALPHABETS
    ]
    exact_rates = [
        sum(ngram in ngram_set for ngram in extract_ngrams(text))
        / len(extract_ngrams(text))
        for ngram_set in ngram_sets
    ]
    assert filters.languages == tuple(ALPHABETS) and filters.false_positives.max() > 0
    assert filters.shares(pa.array(["other", text]))[1] == pytest.approx(
        exact_rates, abs=0.03
    )


def test_identify_languages_handles_edge_case_texts(spark, filters):
    cases = {make_sentence(language, 2).upper(): language for language in ALPHABETS}
    cases |= {
        None: "und",
        "": "und",
        " 12 … 😀": "und",
        "1 " * 200_000 + make_sentence("e", 3): "e",
        "ß": "a",
    }
    predictions_df = identify_languages(
        with_conflicting_columns(make_documents(spark, [*cases, *cases])), filters
    )
    assert_rows(predictions_df.select("text", "lang_pred"), [*cases.items()] * 2)
    assert predictions_df.filter(
        "NOT score BETWEEN 0 AND 1 OR lang_pred = 'und' AND score > 0"
    ).isEmpty()


def test_language_is_undetermined_without_training_data(spark):
    predictions_df = identify_languages(
        make_documents(spark, ["text"]), fit_language_filters(make_documents(spark, []))
    )
    assert_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)])


def test_accuracy_on_held_out_documents(spark, sample):
    held_out_df = queries.document_languages(spark, sample).filter("held_out")
    rows = (
        held_out_df.join(read_table(spark, sample, "documents"), "doc_id")
        .select("lang", "lang_pred")
        .collect()
    )
    assert sum(lang == predicted for lang, predicted in rows) >= 0.98 * len(rows) > 0
