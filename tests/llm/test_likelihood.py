"""Test subword likelihood against brute-force segmentation, and word counts against SQL."""

import math
import os
import struct
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import queries, sql
from tallyhouse.llm.lattice import END, SegmentationLattice, Vocabulary
from tallyhouse.llm.likelihood import fit_language_model, score_documents
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_matches_sql, assert_rows

SMALL_VOCABULARY = Vocabulary.from_scores(
    {
        b" a": -1,
        b"ab": -2,
        b"b": -1.5,
        b" ab": -3,
        b"ba": -2.5,
        "é".encode(): -4,
        b"a b": -1,
    }
)


def enumerate_segmentations(word_bytes):
    """Yield the piece indices and probability of every segmentation of a byte string."""
    if not word_bytes:
        yield [], 1.0
    for index, piece in enumerate(SMALL_VOCABULARY.pieces):
        if word_bytes.startswith(piece):
            for rest, probability in enumerate_segmentations(word_bytes[len(piece) :]):
                yield [index, *rest], probability * math.exp(
                    SMALL_VOCABULARY.scores[index]
                )


def test_forward_algorithm_sums_over_all_segmentations():
    encoded_words = {
        "abab": b" abab",
        "a": b" a",
        "éba": " éba".encode(),
        "😀": " 😀".encode(),
        END: b"\n",
    }
    expected = [
        math.log(sum(p for _, p in enumerate_segmentations(word_bytes)))
        for word_bytes in encoded_words.values()
    ]
    assert SegmentationLattice(SMALL_VOCABULARY).log_marginals(
        pa.array(list(encoded_words))
    ) == pytest.approx(expected)


def test_expected_uses_weights_segmentations_by_probability():
    counts = {"abab": 3, "bab": 2}
    expected = np.zeros(len(SMALL_VOCABULARY.pieces))
    for word, count in counts.items():
        segmentations = list(enumerate_segmentations(b" " + word.encode()))
        for pieces, probability in segmentations:
            np.add.at(
                expected, pieces, count * probability / sum(p for _, p in segmentations)
            )
    assert SegmentationLattice(SMALL_VOCABULARY).expected_uses(
        pa.array(list(counts)), np.array([3, 2])
    ) == pytest.approx(expected)


def test_word_scores_are_independent_of_chunk_boundaries():
    words = [
        "".join(letters)
        for size in range(1, 6)
        for letters in product("abc", repeat=size)
    ]
    expected = [
        math.log(sum(p for _, p in enumerate_segmentations(b" " + word.encode())))
        for word in words
    ]
    assert SegmentationLattice(SMALL_VOCABULARY).log_marginals(
        pa.array(words)
    ) == pytest.approx(expected)


def test_likelihood_of_long_text_without_spaces_factorizes_over_chunks():
    chunk_counts = {b" ": 1, "cababé".encode(): 100_000}
    log_marginal = 0.0
    piece_counts = np.zeros(len(SMALL_VOCABULARY.pieces))
    for chunk, count in chunk_counts.items():
        segmentations = list(enumerate_segmentations(chunk))
        total = sum(probability for _, probability in segmentations)
        log_marginal += count * math.log(total)
        for pieces, probability in segmentations:
            np.add.at(piece_counts, pieces, count * probability / total)
    lattice = SegmentationLattice(SMALL_VOCABULARY)
    text = pa.array(["cababé" * 100_000])
    assert lattice.log_marginals(text) == pytest.approx([log_marginal])
    assert lattice.expected_uses(text, np.array([2])) == pytest.approx(2 * piece_counts)


def test_unigram_model_preserves_scores_and_matches_sentencepiece(tmp_path):
    def serialize_piece(piece, score, piece_type=1):
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(piece.encode()),
            piece.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    # Synthetic model file: the unknown piece and the scored pieces, serialized as a protocol buffer.
    piece_probs = {
        "▁": 0.1,
        "a": 0.2,
        "b": 0.15,
        "▁a": 0.2,
        "ab": 0.25,
        "bab": 0.1,
        "z": 1e-20,
    }
    path = tmp_path / "unigram.model"
    path.write_bytes(
        serialize_piece("<unk>", 0, 2)
        + b"".join(
            serialize_piece(piece, math.log(prob))
            for piece, prob in piece_probs.items()
        )
    )
    segmentations = SentencePieceProcessor(model_file=str(path)).nbest_encode_as_pieces(
        "ababab", 500
    )
    expected = math.log(
        sum(math.prod(map(piece_probs.get, pieces)) for pieces in segmentations)
    )
    assert SegmentationLattice(Vocabulary.from_sentencepiece(path)).log_marginals(
        pa.array(["ababab"])
    ) == pytest.approx([expected])


def test_pretrained_vocabulary_is_normalized_and_covers_unknown_characters():
    vocabulary = Vocabulary.from_sentencepiece(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    assert np.exp(vocabulary.scores).sum() == pytest.approx(1)
    common, rare, unknown = SegmentationLattice(vocabulary).log_marginals(
        pa.array(["the", "qzx", "\U000e0041\x00"])
    )
    assert 0 > common > rare > unknown > -math.inf


@pytest.mark.parametrize("common_words", [3, 500_000])
def test_edge_case_scores_match_reference_for_any_common_word_limit(
    spark, common_words
):
    rows = make_edge_case_rows()
    train_rows = rows[::2]
    model = fit_language_model(
        make_documents(spark, train_rows), SMALL_VOCABULARY, passes=1
    )
    counts = Counter(token for row in train_rows for token in [*tokenize(row[1]), END])
    lattice = SegmentationLattice(model.vocabulary)
    expected = []
    for doc_id, text, *_ in rows:
        tokens = [*tokenize(text), END]
        baseline = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        score = lattice.log_marginals(pa.array(tokens)).sum() / math.log(10)
        expected.append(
            (
                doc_id,
                len(tokens),
                sum(token in counts for token in tokens),
                baseline,
                float(score),
            )
        )
    scored_df = score_documents(
        with_conflicting_columns(make_documents(spark, rows)), model, common_words
    )
    assert_rows(scored_df.drop("perplexity"), expected)


def test_fitting_improves_likelihood_of_held_out_text(spark):
    model = fit_language_model(
        make_documents(spark, [prose(number) for number in range(20)]), SMALL_VOCABULARY
    )
    before, after = (
        SegmentationLattice(v).log_marginals(pa.array(tokenize(prose("unseen")))).sum()
        for v in (SMALL_VOCABULARY, model.vocabulary)
    )
    assert after > before and model.vocabulary.pieces == SMALL_VOCABULARY.pieces


def test_empty_training_set_preserves_initial_scores(spark):
    model = fit_language_model(make_documents(spark, []), SMALL_VOCABULARY)
    end_score = float(
        SMALL_VOCABULARY.scores[SMALL_VOCABULARY.pieces.index(b"\n")]
    ) / math.log(10)
    assert_rows(
        score_documents(make_documents(spark, [None]), model).drop("perplexity"),
        [(0, 1, 0, 0.0, end_score)],
    )
    assert score_documents(make_documents(spark, []), model).isEmpty()


def test_query_matches_sql(spark, sample):
    scored_df = queries.lattice_likelihood(spark, sample)
    assert_matches_sql(
        scored_df.drop("score", "perplexity"), sql.WORD_LIKELIHOOD, sample
    )
