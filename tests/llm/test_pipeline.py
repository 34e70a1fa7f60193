"""Test that each corpus pipeline stage removes exactly the test data it targets."""

import numpy as np
import pytest

import corpus_pipeline
from segmill.llm.packing import assemble_sequences
from segmill.runtime import create_local_df
from segmill.sources.scratch import materialize
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    apply_random_edits,
    make_edge_case_corpus,
    generate_text,
)

# A synthetic benchmark item, and a passage shared by two documents.
ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 51)
CLEAN_TEXTS = [generate_text(seed, 60 + seed) for seed in range(120)]
LOW_QUALITY_TEXTS = [
    generate_text(-seed, 80).upper().replace(" ", "!! ") for seed in range(1, 41)
]
DUPLICATE_TEXTS = [
    CLEAN_TEXTS[5],
    apply_random_edits(CLEAN_TEXTS[100], 0, 1),
    f"{generate_text('a', 90)}.{PASSAGE}",
    f"{PASSAGE},{generate_text('b', 90)}",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df, _ = make_edge_case_corpus(
        spark,
        [
            *CLEAN_TEXTS,
            *LOW_QUALITY_TEXTS,
            *DUPLICATE_TEXTS,
            f"{generate_text('c', 70)} {ITEM}",
        ],
    )
    labels = [(doc_id, int(doc_id < len(CLEAN_TEXTS))) for doc_id in range(150)]
    docs_df.selectExpr("*", "BIGINT(length(text)) AS n_chars").write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_local_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_corpus(spark, [ITEM]).toDF("item_id", "text").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_filters_previous_stage_output(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, folder), name)
        assert output_df.dtypes == docs_df.dtypes
        docs_df, texts_by_stage[name] = output_df, {
            doc_id: row.text
            for doc_id, row in collect_by_id(output_df).items()
            if 0 <= doc_id < 1000
        }
    assert set(texts_by_stage["quality"]) == {*range(120), *range(160, 165)}
    assert set(texts_by_stage["near_duplicates"]) == {*range(120), 162, 163, 164}
    expected_texts = dict(enumerate(CLEAN_TEXTS)) | {
        162: f"{generate_text('a', 90)}.",
        163: f",{generate_text('b', 90)}",
    }
    assert texts_by_stage["repeated_passages"] == expected_texts | {
        164: texts_by_stage["quality"][164]
    }
    assert texts_by_stage["decontamination"] == expected_texts
    assert docs_df.filter("n_chars <> length(text)").count() == 0
    assert set(
        collect_by_id(corpus_pipeline.run(spark, folder).filter("piece = 0"))
    ) == set(collect_by_id(docs_df))


def test_output_contains_token_ids_of_cleaned_texts(spark, folder, ids_of):
    ids_by_piece = {}
    for sequence in assemble_sequences(corpus_pipeline.run(spark, folder)).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.length <= 2048
        ids_by_piece |= {
            (doc_id, piece): ids[offset : offset + length]
            for offset, length, doc_id, piece in sequence.pieces
        }
    for doc_id, text in [
        *enumerate(CLEAN_TEXTS),
        (162, f"{generate_text('a', 90)}."),
        (163, f",{generate_text('b', 90)}"),
    ]:
        assert [
            token
            for key in sorted(ids_by_piece)
            if key[0] == doc_id
            for token in ids_by_piece[key]
        ] == [*ids_of(text), 0]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, stage):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    doc_ids = [
        row.doc_id
        for row in stage(spark, docs_df, folder)
        .filter("doc_id IS NULL OR doc_id = 1008")
        .collect()
    ]
    assert doc_ids == [1008]
    assert stage(spark, docs_df.limit(0), folder).collect() == []
