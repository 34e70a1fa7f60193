"""MinHash signatures of word shingles (Broder, 1997), and near-duplicate clustering of a bounded set of documents."""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from segmill.llm.arrays import Ragged, mix64, lengths_to_offsets
from segmill.llm.words import LOWER_CASE, Words

_MAX_SIGNATURE_LENGTH = 256


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``coordinates`` is the signature length. ``miss_chance`` bounds the false negative probability
    for a pair exactly at the threshold; more similar pairs are far less likely to be missed.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 128
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingle_words must be positive and percent from 1 to 100")
        if (
            not 0 < self.coordinates <= _MAX_SIGNATURE_LENGTH
            or not self.least_collisions
        ):
            raise ValueError(
                f"coordinates must be at most {_MAX_SIGNATURE_LENGTH}, and enough to meet miss_chance"
            )

    @property
    def least_collisions(self) -> int:
        """The minimum number of matching coordinates for a candidate pair, derived from the binomial distribution."""
        n, p = self.coordinates, self.percent / 100
        pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_chance for cdf in accumulate(pmf))

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return the distinct shingle hashes of each text, in ascending order."""
        return Words.of(texts, LOWER_CASE).shingles(self.shingle_words).sets()

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return one signature row per non-empty set. Each entry packs a coordinate and its hash into one integer."""
        starts = sets.offsets[:-1][sets.lengths > 0]
        coordinates = np.arange(self.coordinates, dtype=np.uint64)
        min_hashes = [
            np.minimum.reduceat(sets.values * factor, starts)
            for factor in mix64(coordinates + 1) | 1
        ]
        return (
            mix64(np.column_stack(min_hashes)) * _MAX_SIGNATURE_LENGTH + coordinates
        ).view(np.int64)


def link_documents(
    texts: pa.Array, prefixes: Ragged, labels: np.ndarray, settings: MinHashSettings
) -> np.ndarray:
    """Return updated labels, merging the components of each near-duplicate pair under the smaller label.

    Collisions are counted by skip merging (Li, Lu and Lu, 2008): only the short posting lists, those in
    a document's prefix, are merged. The long lists are only probed for the resulting candidates, by
    comparing signatures. Pairs that already share a label are skipped.
    """
    sets = settings.shingle_sets(texts)
    signatures = settings.signatures(sets)
    sizes = sets.lengths
    min_collisions = settings.least_collisions
    sets = _dictionary_encode(sets)
    prefixes = _dictionary_encode(prefixes)
    postings = Ragged(
        prefixes.owners[np.argsort(prefixes.values)],
        lengths_to_offsets(np.bincount(prefixes.values)),
    )
    labels = labels.copy()
    shingle_to_doc = np.full(len(sets.values), -1, np.int32)
    for doc, size in enumerate(sizes):
        candidates = np.flatnonzero(np.bincount(postings.take(prefixes.at(doc)).values))
        candidates = candidates[
            (candidates > doc) & (labels[candidates] != labels[doc])
        ]
        candidates = candidates[
            (signatures[candidates] == signatures[doc]).sum(axis=1) >= min_collisions
        ]
        if len(candidates):
            shingle_to_doc[sets.at(doc)] = doc
            candidate_sets = sets.take(candidates)
            overlaps = np.add.reduceat(
                shingle_to_doc[candidate_sets.values] == doc,
                candidate_sets.offsets[:-1],
            )
            matches = candidates[
                100 * overlaps
                >= settings.percent * (size + sizes[candidates] - overlaps)
            ]
            labels_to_merge = labels[np.append(matches, doc)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


def _dictionary_encode(sequences: Ragged) -> Ragged:
    return Ragged(
        pa.array(sequences.values).dictionary_encode().indices.to_numpy(),
        sequences.offsets,
    )
