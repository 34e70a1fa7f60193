"""Test word splitting, shingling and token encoding against plain Python references."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from segmill.llm import tokens
from segmill.llm.tasks import iter_text_slices, rebatch_by_key
from segmill.llm.words import LOWER_CASE, Words
from tests.llm.support import EDGE_CASE_ROWS, lower_words, generate_text

TEXT_FRAGMENTS = [
    "a",
    "b",
    "A",
    "abcdefgh",
    " ",
    " ",
    "\n",
    "\x00",
    "é",
    "\u0301",
    "\u00a0",
    ".",
    ",",
    "'s",
    "^",
    "7",
    "Σ",
]
TEXT_FRAGMENTS += ["J", "\u030c", "!", "*", "<|endoftext|>", "<|Endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


def assert_one_to_one(values, hashes):
    assert len(values) == len(hashes)
    assert len(set(values)) == len(set(hashes)) == len(set(zip(values, hashes)))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_words_and_shingles_map_one_to_one_to_hashes(texts, width):
    words = Words.of(pa.array(["unused", *texts])[1:], LOWER_CASE)
    expected_words = list(map(lower_words, texts))
    vocabulary, word_ids = words.numbered()
    assert [
        [vocabulary[word_id].as_py().decode() for word_id in word_ids.at(i)]
        for i in range(len(texts))
    ] == expected_words
    assert_one_to_one(sum(expected_words, []), words.hashed().values.tolist())
    expected_shingles = [
        [
            tuple(doc_words[i : i + width])
            for i in range(max(len(doc_words) - width + 1, bool(doc_words)))
        ]
        for doc_words in expected_words
    ]
    shingles = words.shingles(width)
    assert_one_to_one(sum(expected_shingles, []), shingles.values.tolist())
    assert shingles.sets().lengths.tolist() == [
        len(set(doc_shingles)) for doc_shingles in expected_shingles
    ]


def test_slices_cover_each_text_exactly_once():
    texts = pa.array(["x" * size for size in (0, 500, 10, 4000, 0, 0, 300)])
    chunks = [
        texts[text_slice].to_pylist() for text_slice in iter_text_slices(texts, 600)
    ]
    assert len(chunks) > 2
    assert sum(chunks, []) == texts.to_pylist()


def test_rebatch_does_not_split_groups_across_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [2, 3, 4], [5])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1, 1],
        [2, 2, 2, 3],
        [4],
        [5],
    ]


@pytest.mark.parametrize(
    "name, by_words", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_full_text_tokenization(
    vocabularies, monkeypatch, name, by_words
):
    monkeypatch.setattr(tokens, "_SLOTS", 50)
    tokenizer_json = (vocabularies / name).read_text()
    encoder = tokens.TokenEncoder(tokenizer_json, end_id=7)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_words == by_words

    def assert_matches_tokenizer(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected

    assert_matches_tokenizer(
        [text or "" for _, text in EDGE_CASE_ROWS] + [generate_text(1, 2000)]
    )
    settings(deadline=None, max_examples=300)(given(TEXTS)(assert_matches_tokenizer))()
