"""Test the subword lattice against brute-force segmentation, and word counts against a Counter."""

import math
import random
import struct
import zlib
from collections import Counter

import numpy as np
import pytest

from segmill.llm import queries
from segmill.llm.lattice import SubwordModel
from segmill.llm.word_counts import WordCounts
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    load_document_texts,
    lower_words,
    make_edge_case_corpus,
    generate_text,
)

MODEL = SubwordModel.from_scores(
    {
        b" ": -2,
        b"a": -1,
        b"b": -1.5,
        b" a": -2.5,
        b"ab": -2,
        b"ba": -3,
        b"aba": -3.5,
        b" abab": -4,
        b"zz": -3,
        b"": -2,
    }
    | {"é".encode(): -4, b"q": -9}
)
PIECE_PROBABILITIES = dict(zip(MODEL.pieces, np.exp(MODEL.log_probabilities)))


def normalize_to_bytes(text):
    return "".join(f" {word}" for word in lower_words(text)).encode()


def enumerate_segmentations(data):
    if not data:
        yield [b""]
    for size in range(1, len(data) + 1):
        if data[:size] in PIECE_PROBABILITIES:
            yield from (
                [data[:size], *rest] for rest in enumerate_segmentations(data[size:])
            )


def forward_log10_probability(data):
    log_probs = [0.0]
    for end in range(1, len(data) + 1):
        starts = (
            start
            for start in range(max(0, end - 5), end)
            if data[start:end] in PIECE_PROBABILITIES
        )
        log_probs.append(
            np.logaddexp.reduce(
                [
                    log_probs[start] + math.log(PIECE_PROBABILITIES[data[start:end]])
                    for start in starts
                ]
            )
        )
    return (log_probs[-1] + math.log(PIECE_PROBABILITIES[b""])) / math.log(10)


def compute_laplace_smoothed_scores(train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in [*lower_words(text), ""]
    )
    total = counts.total() + len(counts) + 1
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in [*lower_words(text), ""]]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), pytest.approx(
            sum(math.log10((c + 1) / total) for c in token_counts)
        )


def test_marginal_probability_sums_over_all_segmentations(spark):
    texts = ["abab", "AB  aba\nb", "é baé", "ababab a", "", "x"]
    scores = collect_by_id(MODEL.score(make_corpus(spark, texts)))
    for doc_id, text in enumerate(texts):
        expected = sum(
            math.prod(map(PIECE_PROBABILITIES.get, pieces))
            for pieces in enumerate_segmentations(normalize_to_bytes(text))
        )
        assert scores[doc_id].log10_probability == pytest.approx(math.log10(expected))


def test_from_sentencepiece_preserves_score_differences(tmp_path):
    def encode_piece(piece, score, piece_type=1):
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(piece.encode()),
            piece.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    # Hand-encode a synthetic SentencePiece model: the unknown piece, a control piece and three normal pieces.
    path = tmp_path / "unigram.model"
    pieces = [
        ("<unk>", 0, 2),
        ("<s>", 0, 3),
        ("\N{LOWER ONE EIGHTH BLOCK}a", -1.25),
        ("b", -2.5),
        ("ab", -4),
    ]
    path.write_bytes(b"".join(encode_piece(*piece) for piece in pieces))
    model = SubwordModel.from_sentencepiece(str(path))
    scores = dict(zip(model.pieces, model.log_probabilities))
    assert [
        scores[piece] - scores[b"ab"] for piece in (b" a", b"b", b"z")
    ] == pytest.approx([2.75, 1.5, 0])
    assert not {b"<unk>", b"<s>"} & scores.keys()
    assert np.exp(model.log_probabilities).sum() == pytest.approx(1)


def test_em_iteration_weights_piece_counts_by_posterior(spark):
    texts = ["abab ab", "abab", "b é"]
    expected_counts = Counter(
        {piece: 2 * prob for piece, prob in PIECE_PROBABILITIES.items()}
    )
    for text in texts:
        segmentations = [
            (math.prod(map(PIECE_PROBABILITIES.get, pieces)), pieces)
            for pieces in enumerate_segmentations(normalize_to_bytes(text))
        ]
        for weight, pieces in segmentations:
            for piece in pieces:
                expected_counts[piece] += weight / sum(w for w, _ in segmentations)
    adapted = MODEL.adapted(
        WordCounts.of(make_corpus(spark, texts)), iterations=1, prior_pieces=2
    )
    expected_probs = [
        expected_counts[piece] / expected_counts.total() for piece in MODEL.pieces
    ]
    np.testing.assert_allclose(np.exp(adapted.log_probabilities), expected_probs)


def test_chunking_long_words_preserves_all_segmentations(spark):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("aaabbbzzqé漢", k=size))
        for size in (31, 32, 33, 64, 500, 20_000)
    ]
    texts = [*words, " ".join(words), "ab" * 200, "z" * 301 + "q" * 40]
    scores = collect_by_id(MODEL.score(make_corpus(spark, texts, partitions=1)))
    for doc_id, text in enumerate(texts):
        assert scores[doc_id].log10_probability == pytest.approx(
            forward_log10_probability(normalize_to_bytes(text)), rel=1e-10
        )


def test_piece_counts_match_for_long_and_short_words(spark):
    def compute_relative_probs(texts):
        adapted = MODEL.adapted(
            WordCounts.of(make_corpus(spark, texts)), iterations=1, prior_pieces=1e-9
        )
        probs = dict(zip(adapted.pieces, np.exp(adapted.log_probabilities)))
        return [
            probs[piece] / probs[b"q"] for piece in (b"a", b"b", b"ab", b"ba", b"aba")
        ]

    assert compute_relative_probs(["qababab" * 300]) == pytest.approx(
        compute_relative_probs(["qababab"] * 300)
    )


def test_both_models_match_reference_scores_on_edge_cases(spark):
    docs_df, texts = make_edge_case_corpus(
        spark, [generate_text(seed, 80) for seed in range(12)]
    )
    scores = collect_by_id(MODEL.score(docs_df))
    assert {
        doc_id: row.log10_probability for doc_id, row in scores.items()
    } == pytest.approx(
        {
            doc_id: forward_log10_probability(normalize_to_bytes(text))
            for doc_id, text in texts.items()
        }
    )
    counts = WordCounts.of(docs_df.where("doc_id > 5"))
    assert np.isfinite(MODEL.adapted(counts, iterations=1).log_probabilities).all()
    expected = list(
        compute_laplace_smoothed_scores(
            [text for doc_id, text in texts.items() if doc_id > 5], texts
        )
    )
    for num_common_words in (1, 200, 10**6):
        assert (
            sorted(map(tuple, counts.score(docs_df, num_common_words).collect()))
            == expected
        )


def test_empty_corpus_leaves_model_unchanged_and_returns_no_scores(spark):
    empty_df = make_corpus(spark, [])
    counts = WordCounts.of(empty_df)
    np.testing.assert_allclose(
        MODEL.adapted(counts).log_probabilities, MODEL.log_probabilities
    )
    assert counts.score(make_corpus(spark, ["two words"])).collect() == [(0, 3, 0, 0.0)]
    assert counts.score(empty_df).count() == MODEL.score(empty_df).count() == 0


def test_vocabulary_adaptation_improves_held_out_likelihood(
    spark, tables, vocabularies
):
    texts = load_document_texts(tables)
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    actual = collect_by_id(queries.lattice_scores(spark, tables))
    assert {doc_id for doc_id, row in actual.items() if row.held_out} == held_out_ids
    assert {row.train_tokens for row in actual.values()} == {
        sum(r.n_tokens for r in actual.values() if not r.held_out)
    }
    for doc_id, *expected in compute_laplace_smoothed_scores(
        [texts[train_id] for train_id in texts.keys() - held_out_ids], texts
    ):
        assert [
            actual[doc_id].n_tokens,
            actual[doc_id].n_known,
            actual[doc_id].base_score,
        ] == expected
    base_model = SubwordModel.from_sentencepiece(
        str(vocabularies / queries.SUBWORD_VOCABULARY)
    )
    base_log_likelihood = (
        base_model.score(
            make_corpus(spark, [(doc_id, texts[doc_id]) for doc_id in held_out_ids])
        )
        .toPandas()
        .log10_probability.sum()
    )
    assert (
        0
        > sum(actual[doc_id].score for doc_id in held_out_ids)
        > 0.8 * base_log_likelihood
    )
