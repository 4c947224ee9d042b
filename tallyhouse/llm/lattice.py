"""Word segmentation lattices over a subword vocabulary (Kudo, 2018)."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.batches import chunk_slices, offsets

END = ""

# Words contain no whitespace, so these bytes are safe to use as word-start, end-of-text and separator markers.
_WORD_START, _TEXT_END, _GAP = b" ", b"\n", b"\t"
_BYTES_PER_LATTICE = 1 << 17


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces as UTF-8 bytes and their natural log probabilities. A leading space marks the start of a word."""

    pieces: tuple[bytes, ...]
    scores: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> "Vocabulary":
        """Build a vocabulary with byte fallback: any missing single byte or end marker gets the lowest score."""
        piece_scores = {
            piece: score for piece, score in scores.items() if _is_valid_piece(piece)
        }
        single_bytes = filter(_is_valid_piece, (bytes([value]) for value in range(256)))
        piece_scores = (
            dict.fromkeys(single_bytes, min(piece_scores.values(), default=0.0))
            | piece_scores
        )
        values = np.array(list(piece_scores.values()), np.float64)
        return cls(tuple(piece_scores), values - np.logaddexp.reduce(values))

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Read a SentencePiece model file.

        Unigram scores are already log probabilities and are kept. BPE scores are integer ranks, which are converted
        to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            index
            for index in range(model.get_piece_size())
            if not any(check(index) for check in special_checks)
        ]
        scores = np.array([model.get_score(index) for index in ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = (
            model.id_to_piece(index).replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
            for index in ids
        )
        return cls.from_scores(dict(zip(pieces, scores)))

    def updated(self, expected_counts: np.ndarray, prior_weight: float) -> "Vocabulary":
        """Return a copy rescored from expected counts, with the current scores as ``prior_weight`` pseudo-counts."""
        counts = expected_counts + prior_weight * np.exp(self.scores)
        return replace(self, scores=np.log(counts / counts.sum()))


class SegmentationLattice:
    """Marginalises over word segmentations. ``END`` is the end-of-text token."""

    def __init__(self, vocabulary: Vocabulary):
        self._scores = vocabulary.scores
        self._lengths = np.array([len(piece) for piece in vocabulary.pieces])
        self._finder = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, piece in enumerate(vocabulary.pieces):
            self._finder.add_word(piece.decode("latin-1"), index)
        self._finder.make_automaton()

    def log_marginals(self, words: pa.Array) -> np.ndarray:
        """Return the natural logarithm of each word's probability, summed over all its segmentations."""
        return np.concatenate(
            [[], *(lattice.log_marginals() for _, lattice in self._lattices(words))]
        )

    def expected_uses(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``counts``."""
        piece_counts = np.zeros(len(self._scores))
        for chunk, lattice in self._lattices(words):
            piece_counts += np.bincount(
                lattice.pieces, lattice.flows(counts[chunk]), len(piece_counts)
            )
        return piece_counts

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, "_Lattice"]]:
        for chunk in chunk_slices(
            pc.binary_length(words).to_numpy() + 2, _BYTES_PER_LATTICE
        ):
            encoded = [
                _WORD_START + word if word else _TEXT_END
                for word in words[chunk].cast(pa.binary()).to_pylist()
            ]
            matches = self._finder.iter(_GAP.join(encoded).decode("latin-1"))
            inclusive_ends, pieces = (
                np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
            )
            ends = inclusive_ends + 1
            lengths = np.array([len(word) for word in encoded])
            yield chunk, _Lattice(
                lengths, ends - self._lengths[pieces], ends, pieces, self._scores
            )


class _Lattice:
    """A batch of word lattices, with one node per byte boundary and one edge per piece occurrence.

    Every segmentation passes through any boundary that no piece spans, so words split there into independent segments
    whose probabilities multiply. Edges are layered by their end offset within the segment, and each layer is vectorised
    across segments, so even text without spaces takes no more steps than the byte length of its longest segment.
    """

    def __init__(
        self,
        lengths: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
        scores: np.ndarray,
    ):
        word_bounds = offsets(lengths + 1)
        spanning = np.cumsum(
            np.bincount(starts + 1, None, word_bounds[-1])
            - np.bincount(ends, None, word_bounds[-1])
        )
        split_points = np.flatnonzero(spanning == 0)
        segments = np.cumsum(spanning == 0)[starts] - 1
        depths = (ends - split_points[segments]).astype(
            np.min_scalar_type(np.diff(split_points).max())
        )
        order = np.argsort(depths, kind="stable")
        # Each split point has two nodes: the last of one segment and the first of the next.
        self.starts = (starts + segments)[order]
        self.ends = (ends + segments)[order]
        self.pieces = pieces[order]
        self.weights = scores[self.pieces]
        self.last_nodes = split_points[1:] + np.arange(len(split_points) - 1)
        self.word_of_stretch = (
            np.searchsorted(word_bounds, split_points[:-1], "right") - 1
        )
        self.layer_bounds = offsets(np.bincount(depths)[1:]).tolist()

    def log_marginals(self) -> np.ndarray:
        """Return the log probability of each word."""
        return np.bincount(self.word_of_stretch, self.forward()[self.last_nodes])

    def forward(self) -> np.ndarray:
        """Return the log probability of reaching each node from the start of its segment."""
        log_alpha = np.zeros(self.last_nodes[-1] + 1)
        is_first_edge = np.diff(self.ends, prepend=-1) != 0
        for low, high in pairwise(self.layer_bounds):
            (first_edges,) = is_first_edge[low:high].nonzero()
            incoming_scores = log_alpha[self.starts[low:high]] + self.weights[low:high]
            log_alpha[self.ends[low + first_edges]] = np.logaddexp.reduceat(
                incoming_scores, first_edges
            )
        return log_alpha

    def flows(self, counts: np.ndarray) -> np.ndarray:
        """Propagate word counts backwards through the lattice and return the expected count of each edge."""
        log_alpha = self.forward()
        edge_flows = np.exp(
            log_alpha[self.starts] + self.weights - log_alpha[self.ends]
        )
        node_flows = np.zeros(len(log_alpha))
        node_flows[self.last_nodes] = counts[self.word_of_stretch]
        for high, low in pairwise(reversed(self.layer_bounds)):
            edge_flows[low:high] *= node_flows[self.ends[low:high]]
            node_flows[self.starts[low:high]] += edge_flows[low:high]
        return edge_flows


def _is_valid_piece(piece: bytes) -> bool:
    content = piece.removeprefix(_WORD_START)
    return piece in (_WORD_START, _TEXT_END) or content.split() == [content]
