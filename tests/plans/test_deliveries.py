"""Tests for incremental updates to stored feature statistics and cluster assignments."""

import pytest

from segmill import FeatureCoding, Segmenter
from segmill.plans.assignments import AssignmentTable
from segmill.plans.statistics import FeatureStatistics
from segmill.runtime import create_local_df
from segmill.sources.incremental import Delivery
from tests.support import assert_same_rows


def test_merged_statistics_match_full_refit_when_cardinality_check_outcome_changes(
    spark, tmp_path
):
    df = spark.range(400).selectExpr(
        "id",
        "STRING(id % 30) AS admitted_later",
        "IF(id < 40, 'same', STRING(id)) AS rejected_later",
        "IF(id < 40, NULL, sin(id) + 1e6) AS filled_later",
        "IF(id < 40, 1, 2) AS constant_in_each",
    )
    for name, predicate, is_new in [
        ("first", "id < 40", True),
        ("second", "id >= 40", True),
        ("first", "true", False),
    ]:
        assert (
            FeatureStatistics(spark, str(tmp_path)).add(
                Delivery(name), df.filter(predicate)
            )
            is is_new
        )
    statistics = FeatureStatistics(spark, str(tmp_path))
    assert statistics.add(Delivery("empty"), df.limit(0))
    assert statistics.coding().vocabulary.columns == ["admitted_later"]
    assert_same_rows(
        statistics.coding().layout(spark).toArrow(),
        FeatureCoding.fit(df).layout(spark).toArrow(),
    )
    with pytest.raises(ValueError, match="other feature columns"):
        statistics.add(Delivery("narrower"), df.drop("filled_later"))


def test_encoding_prunes_count_partitions_of_rejected_columns(spark, tmp_path):
    df = spark.range(400).selectExpr("STRING(id % 3) AS `a/b=c`", "STRING(id) AS note")
    for name in ("first", "second"):
        FeatureStatistics(spark, str(tmp_path)).add(Delivery(name), df)
    files = list(tmp_path.glob("*/column_name=note/*.parquet"))
    for file in files:
        file.write_text("deliberately corrupted for this test")
    assert files and FeatureStatistics(
        spark, str(tmp_path)
    ).coding().vocabulary.columns == ["a/b=c"]


def test_merge_upserts_assignments_and_skips_unseen_categories(spark, tmp_path):
    def make_contacts_df(*rows):
        return create_local_df(spark, rows, "id bigint, job string, x double")

    original_df = make_contacts_df(
        (1, "a", 0.0), (1, "a", 0.0), (2, "a", 0.0), (3, "a", 9.0)
    )
    personas_df = create_local_df(
        spark,
        [(10, "a", 0.0), (20, "a", 9.0)],
        "segment_id bigint, job string, x double",
    )
    table = AssignmentTable(spark, str(tmp_path), "id")
    with pytest.raises(FileNotFoundError):
        table.merge(Delivery("too early"), original_df)
    assert table.create(original_df, Segmenter.from_personas(original_df, personas_df))
    january_df = make_contacts_df(
        (2, "a", 9.0), (3, "new", 0.0), (4, "a", 0.0), (4, "a", 0.0), (5, None, 0.0)
    )
    assert table.merge(Delivery("january"), january_df)
    assert table.merge(Delivery("february"), make_contacts_df((4, "a", 9.0)))
    reopened = AssignmentTable(spark, str(tmp_path), "id")
    assert not reopened.merge(Delivery("january"), january_df)
    assert sorted(reopened.read().drop("squared_distance").collect()) == [
        (1, 10, "original"),
        (2, 20, "corrected"),
        (3, 20, "original"),
        (4, 20, "added"),
    ]
