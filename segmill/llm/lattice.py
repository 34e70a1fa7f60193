"""Text likelihood under a unigram subword model, marginalised over all segmentations (Kudo, 2018).

The model samples pieces independently until it samples the end token. Text is split into lowercase words,
each prefixed with a space. Pieces never cross word boundaries, so a text's lattice is the concatenation of
its word lattices, and the forward algorithm runs once per distinct word in a block. Long words, as in
scripts without spaces, are split further at positions that no piece spans.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

from segmill.llm.arrays import Ragged, concat_ranges, run_starts
from segmill.llm.corpus import prepare_documents
from segmill.llm.tasks import cache_per_worker, iter_text_blocks, iter_text_slices
from segmill.llm.word_counts import END_TOKEN, WORD_BLOCK_BYTES, WordCounts
from segmill.llm.words import LOWER_CASE, Words

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Longer words are split into parts of about this size for vectorised processing, but only where no segmentation is lost.
_PART_BYTES = 32

# Counting pieces keeps a part's whole lattice in memory, so longer parts are split even in the middle of a piece.
_COUNTED_BYTES = 128


@dataclass(frozen=True, eq=False)
class SubwordModel:
    """A unigram model: sorted ``pieces``, starting with the end token, and their natural ``log_probabilities``."""

    pieces: tuple[bytes, ...]
    log_probabilities: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> "SubwordModel":
        """Normalise log weights. The end token and single bytes default to the minimum, so any text can be scored."""
        required = [END_TOKEN, *(bytes([byte]) for byte in range(256))]
        pieces, weights = zip(
            *sorted(
                (dict.fromkeys(required, min(scores.values())) | dict(scores)).items()
            )
        )
        return cls(pieces, np.array(weights) - np.logaddexp.reduce(weights))

    @classmethod
    def from_sentencepiece(cls, path: str) -> "SubwordModel":
        """Load pieces and scores from an existing SentencePiece vocabulary.

        Unigram vocabulary scores are log probabilities. BPE vocabulary scores are integers that
        only rank the pieces, so they are converted to weights using Zipf's law.
        """
        vocabulary = SentencePieceProcessor(model_file=path)
        special_checks = (
            vocabulary.is_control,
            vocabulary.is_unknown,
            vocabulary.is_unused,
            vocabulary.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(vocabulary))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([vocabulary.get_score(piece_id) for piece_id in ids])
        if (scores % 1 == 0).all():
            scores = -np.log1p(np.searchsorted(np.sort(-scores), -scores))
        pieces = (
            vocabulary.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            for piece_id in ids
        )
        return cls.from_scores(dict(zip(pieces, scores)))

    def adapted(
        self, counts: WordCounts, iterations: int = 2, prior_pieces: float = 1000.0
    ) -> "SubwordModel":
        """Return a model with the same pieces, adapted to a corpus by expectation-maximisation.

        Each iteration is one pass over all distinct words. This model is both the initial estimate and a
        prior with ``prior_pieces`` pseudo-counts, so an empty corpus leaves the probabilities unchanged.
        """
        model = self
        prior = prior_pieces * np.exp(self.log_probabilities)
        for _ in range(iterations):
            piece_counts = prior + model._expected_uses(counts)
            model = SubwordModel(self.pieces, np.log(piece_counts / piece_counts.sum()))
        return model

    def score(self, df: DataFrame) -> DataFrame:
        """Return the marginal ``log10_probability`` of the full text for each ``doc_id``. Only ids are shuffled.

        Null or empty text gets the probability of the end token alone. Rows with a null id are dropped,
        rows are deduplicated by id, and other columns are ignored.
        """
        get_lattice = cache_per_worker(
            df.sparkSession, _Lattice, self.pieces, self.log_probabilities
        )
        end_log_prob = self.log_probabilities[0]

        def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, WORD_BLOCK_BYTES):
                words, texts = Words.of(block["text"], LOWER_CASE).numbered()
                marginals = np.zeros(len(words))
                for word_slice in iter_text_slices(words):
                    marginals[word_slice] = get_lattice().marginals(
                        _prepend_space(words[word_slice])
                    )
                log_probs = texts.sums(marginals[texts.values]) + end_log_prob
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "log10_probability": log_probs / np.log(10),
                    }
                )

        return prepare_documents(df).mapInArrow(
            score_texts, "doc_id bigint, log10_probability double"
        )

    def _expected_uses(self, counts: WordCounts) -> np.ndarray:
        get_lattice = cache_per_worker(
            counts.table.sparkSession, _Lattice, self.pieces, self.log_probabilities
        )
        vocab_size = len(self.pieces)

        def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            piece_counts = np.zeros(vocab_size)
            for block in iter_text_blocks(batches):
                piece_counts += get_lattice().expected_uses(
                    _prepend_space(block["text"]), block["count"].to_numpy()
                )
            yield pa.record_batch(
                {
                    "piece": np.flatnonzero(piece_counts),
                    "uses": piece_counts[piece_counts > 0],
                }
            )

        words_df = counts.table.filter(length("word") > 0).withColumnRenamed(
            "word", "text"
        )
        totals = (
            words_df.mapInArrow(count_pieces, "piece bigint, uses double")
            .groupBy("piece")
            .sum("uses")
            .toArrow()
        )
        piece_counts = np.bincount(
            totals[0].to_numpy(), totals[1].to_numpy(), vocab_size
        )
        piece_counts[0] = counts.texts
        return piece_counts


class _Lattice:
    """A trie of pieces with forward and backward passes vectorised across strings. Node 0 is the dead state."""

    def __init__(self, pieces: Sequence[bytes], log_probabilities: np.ndarray):
        prefixes = sorted(
            {piece[:size] for piece in pieces for size in range(len(piece))}
        )
        nodes = {
            path: node_id
            for node_id, path in enumerate(dict.fromkeys([*prefixes, *pieces]), 1)
        }
        self._children = np.zeros((len(nodes) + 1, 256), np.int32)
        for path, node_id in nodes.items():
            if path:
                self._children[nodes[path[:-1]], path[-1]] = node_id
        self._first_nodes = self._children[nodes[b""]]
        self._piece_nodes = np.array([nodes[piece] for piece in pieces])
        self._weights = np.full(len(nodes) + 1, -np.inf)
        self._weights[self._piece_nodes] = log_probabilities

    def marginals(self, strings: Ragged) -> np.ndarray:
        """Return each string's log probability, marginalised over its segmentations."""
        parts, string_idx = self._independent_parts(strings)
        order = np.argsort(-parts.lengths)
        log_probs = np.zeros(len(order))
        for _, _, forward in self._steps(parts, order):
            log_probs[: len(forward)] = forward
        return np.bincount(string_idx[order], log_probs)

    def expected_uses(self, strings: Ragged, counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighting the strings by ``counts``."""
        strings, string_idx = self._independent_parts(strings)
        parts = -(-strings.lengths // _COUNTED_BYTES)
        counts = counts[string_idx]
        starts = np.repeat(
            strings.offsets[:-1], parts
        ) + _COUNTED_BYTES * concat_ranges(np.zeros_like(parts), parts)
        strings = Ragged(strings.values, np.append(starts, len(strings.values)))
        counts = np.repeat(counts, parts)
        order = np.argsort(-strings.lengths)
        steps = list(self._steps(strings, order))
        boundary_counts = np.zeros((len(steps) + 1, len(order)))
        boundary_counts[strings.lengths[order], np.arange(len(order))] = counts[order]
        node_counts = np.zeros(len(self._weights))
        for end, (nodes, path_log_probs, forward) in reversed(
            list(enumerate(steps, 1))
        ):
            edge_counts = (
                np.exp(path_log_probs - forward) * boundary_counts[end, : len(forward)]
            )
            boundary_counts[end - len(nodes) : end, : len(forward)] += edge_counts[::-1]
            np.add.at(node_counts, nodes.ravel(), edge_counts.ravel())
        return node_counts[self._piece_nodes]

    def _independent_parts(self, strings: Ragged) -> tuple[Ragged, np.ndarray]:
        """Split long strings at boundaries shared by all segmentations. Return the parts and their string indices."""
        long_idx = np.flatnonzero(strings.lengths > _PART_BYTES)
        starts = concat_ranges(strings.offsets[long_idx], strings.lengths[long_idx])
        limits = np.repeat(strings.offsets[long_idx + 1], strings.lengths[long_idx])
        ends = self._piece_ends(strings.values, starts, limits)
        splits = ends[(np.maximum.accumulate(ends) == starts + 1) & (ends < limits)]
        splits = splits[run_starts(splits // _PART_BYTES)]
        insert_idx = np.searchsorted(strings.offsets, splits)
        string_idx = np.insert(
            np.arange(len(strings.lengths)), insert_idx, insert_idx - 1
        )
        return (
            Ragged(strings.values, np.insert(strings.offsets, insert_idx, splits)),
            string_idx,
        )

    def _piece_ends(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the end offset of the longest piece that matches at each start without exceeding its limit."""
        ends = starts + 1
        active = np.arange(len(starts))
        nodes = self._first_nodes[data[starts]]
        size = 1
        while (
            can_extend := (nodes > 0) & (starts[active] + size < limits[active])
        ).any():
            active = active[can_extend]
            nodes = self._children[nodes[can_extend], data[starts[active] + size]]
            size = size + 1
            matched = active[self._weights[nodes] > -np.inf]
            ends[matched] = starts[matched] + size
        return ends

    def _steps(
        self, strings: Ragged, longest_first: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run the forward algorithm one byte at a time, yielding arrays with one column per unfinished string.

        Row d of the first two arrays describes the last d + 1 bytes: their trie node, and the log probability
        of all segmentations with those bytes as the final piece. The third array is the log-sum-exp over the rows.
        """
        starts = strings.offsets[longest_first]
        lengths = strings.lengths[longest_first]
        nodes = np.zeros((0, len(starts)), np.int32)
        prev_forward = np.zeros((1, len(starts)))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            symbols = strings.values[starts[:num_active] + position]
            nodes = np.concatenate(
                [
                    self._first_nodes[None, symbols],
                    self._children[nodes[:, :num_active], symbols],
                ]
            )
            while not nodes[-1].any():
                nodes = nodes[:-1]
            prev_forward = prev_forward[: len(nodes), :num_active]
            path_log_probs = prev_forward + self._weights[nodes]
            forward = np.logaddexp.reduce(path_log_probs)
            prev_forward = np.concatenate([forward[None], prev_forward])
            yield nodes, path_log_probs, forward


def _prepend_space(words: pa.Array) -> Ragged:
    return Ragged.of_bytes(pc.binary_join_element_wise(b"", words, b" "))
