"""Test the license scanner against a brute-force phrase search."""

import re
from itertools import product

import pytest

from segmill.llm import queries, queries_sql
from segmill.llm.license_notices import LICENSE_NAMES, LICENSE_NOTICES, Template
from segmill.llm.licenses import scan_licenses
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import assert_same_rows, get_physical_plan, run_duckdb_sql


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def test_license_names_match_on_consecutive_words(spark):
    docs_df, texts = make_edge_case_corpus(
        spark,
        [
            "MIT_LICENSE",
            "mit mit license, (Apache)\nLicense; the GNU General-Public-License: MIT license",
            "general public x general public license",
            "license mit",
            "submit license, mit licenses, mİt license, mit\u00a0license, mit 2 license",
            f"{generate_text(1, 20_000)} apache license",
            "mit license " * 2000,
        ],
    )
    actual = collect_by_id(scan_licenses(docs_df, LICENSE_NAMES))
    assert actual.keys() == texts.keys()
    phrases = [tokenize_words(template.text) for template in LICENSE_NAMES]
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        candidates = product(range(len(words)), enumerate(phrases))
        expected_matches = [
            (pos, template_idx)
            for pos, (template_idx, phrase) in candidates
            if words[pos : pos + len(phrase)] == phrase
        ]
        assert actual[doc_id].n_words == len(words)
        assert actual[doc_id].matches == [
            (pos, template_idx, LICENSE_NAMES[template_idx].label, 1.0)
            for pos, template_idx in expected_matches
        ]


def test_notices_require_all_key_phrases_and_are_scored_on_remaining_words(spark):
    verbatim_notices = [
        f"{generate_text(i, i)} {template.text} {generate_text(-i, 30)}"
        for i, template in enumerate(LICENSE_NOTICES)
    ]
    # Synthetic notices: one reworded, one missing its second key phrase, and one with that phrase too far away.
    mit_prefix = "Permission is hereby granted, free of charge, to"
    modified_notices = [
        (
            100,
            f"{mit_prefix} anyone who gets a copy of this program and its manuals, to use it without restriction",
        ),
        (101, f"{mit_prefix} any person obtaining a copy of this software"),
        (102, f"{mit_prefix} {generate_text(1, 200)} without restriction"),
        (103, "This work is licensed under the GNU General Public License, version 3."),
    ]
    actual = collect_by_id(
        scan_licenses(
            make_corpus(spark, verbatim_notices + modified_notices), LICENSE_NOTICES
        )
    )
    for i in range(len(verbatim_notices)):
        assert [match.score for match in actual[i].matches if match.template == i] == [
            1.0
        ]
    assert [
        (match.label, 0.3 < match.score < 0.9) for match in actual[100].matches
    ] == [("mit", True)]
    assert actual[101].matches == actual[102].matches == []
    assert [match.label for match in actual[103].matches] == ["gpl-3.0"]


def test_scan_handles_empty_corpus_and_rejects_invalid_templates(spark):
    assert scan_licenses(make_corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="not in its text"):
        scan_licenses(
            make_corpus(spark, []), [Template("own", "some words", ("other words",))]
        )


def test_query_matches_reference_sql_without_python_udfs(spark, tables):
    actual = queries.license_labels(spark, tables)
    expected = run_duckdb_sql(tables, queries_sql.LICENSE_NAME_POSITIONS)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(actual))
    actual = actual.toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    for row in actual.to_pylist():
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 <= row["score"] <= 1 and bool(row["score"]) == bool(row["labels"])
