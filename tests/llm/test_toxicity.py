"""Test the CNN toxicity classifier, threshold calibration and held-out accuracy. Toxic terms are made-up words."""

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.calibration import calibrate_thresholds
from tallyhouse.llm.text_cnn import (
    NetworkSettings,
    TextNetwork,
    encode_words,
    train_network,
)
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity_model, toxicity_report
from tallyhouse.sources.tables import read_table
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_data_folder, table

SMALL_NETWORK_SETTINGS = NetworkSettings(buckets=1 << 14, steps=150)


def make_labels(spark, rows):
    return table(spark, "doc_id bigint, toxic int", rows)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = TextNetwork(
        np.arange(-1, 29),
        *(rng.normal(0, 0.5, shape) for shape in ((30, 3), (2, 3, 4), 4, 4, 1)),
    )
    batch = (rng.integers(0, 29, (12, 2)), np.array([5, 7]))
    labels = np.array([True, False])

    def compute_loss():
        return -np.log(np.abs(network.probabilities(*batch) - ~labels)).mean()

    dense_grads, buckets, bucket_grads = network.gradients(*batch, labels)
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, buckets, bucket_grads)
    for weights, gradient in zip(
        [*network.dense_weights(), network.embeddings[1:]],
        [*dense_grads, embedding_grads[1:]],
    ):
        initial_loss = compute_loss()
        perturbation = 1e-7 * rng.standard_normal(weights.shape)
        weights += perturbation
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_wide_filters_learn_word_order_and_scores_are_batch_independent():
    texts = [
        f"{prose(n % 3, 5)} {'you grobnak' if n % 2 else 'grobnak you'} {prose(n % 5, 5)}"
        for n in range(60)
    ]
    encoded, lengths = encode_words(pa.array(texts))
    sequences = np.split(encoded, np.cumsum(lengths)[:-1])
    labels = np.arange(60) % 2 == 1
    network = train_network(
        sequences[:20],
        labels[:20],
        NetworkSettings(buckets=SMALL_NETWORK_SETTINGS.buckets),
    )
    scores = network.probabilities(encoded, lengths)
    assert ((scores > 0.5) == labels).all()
    assert scores.tolist() == [
        network.probabilities(sequence, np.array([len(sequence)]))[0]
        for sequence in sequences
    ]


def test_calibrated_thresholds_minimize_errors_per_group(spark):
    cases = {
        "low": (0.1, 0.4),
        "high": (0.8, 0.95),
        "apart": (0.1, 0.9),
        None: (0.9, 0.2),
    }
    rows = [
        (group, score, bool(label))
        for group, scores in cases.items()
        for label, score in enumerate(scores)
    ] * 5
    rows += [
        ("few", 0.1, True),
        ("few", 0.0, False),
        ("low", None, True),
        ("low", 0.2, None),
    ]
    thresholds = calibrate_thresholds(
        table(spark, "group string, score double, label boolean", rows), 0.7
    )
    assert_rows(
        thresholds, [("low", 0.4), ("high", 0.81), ("apart", 0.7), (None, 0.91)]
    )


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark):
    examples = [
        (
            100 + n,
            prose(f"x{n}") + " grobnak" * (n % 2),
            ["en", None][n % 3 == 0],
            "web",
            1,
        )
        for n in range(60)
    ]
    labels_df = make_labels(
        spark,
        [
            *((100 + n, n % 2) for n in range(60)),
            (101, 0),
            (102, None),
            (None, 1),
            (999, 1),
        ],
    )
    toxic_row = (12, prose("long", 30_000) + " Grobnak!", "xx", None, None)
    docs = with_conflicting_columns(
        make_documents(spark, [*make_edge_case_rows(), toxic_row, *examples])
    )
    filtered_df = drop_toxic(
        docs,
        labels_df,
        fit_toxicity_model(docs, labels_df, SMALL_NETWORK_SETTINGS, max_examples=50),
    )
    assert_rows(
        filtered_df,
        with_conflicting_columns(
            make_documents(spark, [*make_edge_case_rows(), *examples[::2]])
        ),
    )


@pytest.mark.parametrize("known", [[], [(0, 0), (1, 0)], [(n, 1) for n in range(9)]])
def test_rejects_nothing_without_examples_of_both_classes(spark, known):
    docs = make_documents(spark, [*map(prose, range(9)), None])
    known = make_labels(spark, known)
    report = toxicity_report(
        docs, known, fit_toxicity_model(docs, known, SMALL_NETWORK_SETTINGS)
    ).collect()
    assert len(report) == 10 and all(
        0 < row.score < 0.7 and not row.rejected for row in report
    )


def test_precision_and_recall_on_held_out_labels(spark):
    folder = get_data_folder("sf0.1")
    scored_df = queries.toxicity_scores(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    held_out_pdf = scored_df.where("held_out").toPandas()
    for predictions in (held_out_pdf.predicted == 1, held_out_pdf.rejected):
        true_positives = (predictions & (held_out_pdf.toxic == 1)).sum()
        assert (
            true_positives >= 0.85 * held_out_pdf.toxic.sum()
            and true_positives >= 0.85 * predictions.sum()
        )
