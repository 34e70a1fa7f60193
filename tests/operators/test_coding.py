"""Tests for feature encoding on small DataFrames with edge-case rows."""

from decimal import Decimal
from math import inf, nan

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    Imputer,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql.functions import col, lower

from segmill import FeatureCoding, FeatureSettings, featurize
from segmill.functions.vectors import explode_slots, explode_nonzero_slots
from segmill.operators import assembly, lookup, ranking, vocabulary
from segmill.operators.coding import ColumnLeftOutWarning
from segmill.operators.drift import slot_drift, find_unseen_levels
from segmill.operators.levels import PERMISSIVE_LEVEL_GATE
from segmill.operators.manifest import Manifest
from segmill.operators.roles import ALL_NUMBER_TYPES
from segmill.runtime import create_local_df
from tests.support import (
    build_feature_matrix,
    get_physical_plan,
    collect_feature_vectors,
)

UNGATED_SETTINGS = FeatureSettings(gate=PERMISSIVE_LEVEL_GATE)


@pytest.fixture(params=["inline and dense", "joined and sparse", "shuffled and sparse"])
def any_size(request, monkeypatch):
    """Run a test against the query plans used for small, large and very large vocabularies."""
    if request.param != "inline and dense":
        monkeypatch.setattr(vocabulary, "INLINE_LEVELS", 1)
        monkeypatch.setattr(assembly, "DENSE_SLOTS", 0)
    if request.param == "shuffled and sparse":
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", 250)
        monkeypatch.setattr(ranking, "WINDOW_ROWS", 1)


@pytest.fixture
def colours(spark):
    rows = [
        (1, 2.0, 1, 7.0, "red"),
        (2, None, 2, 7.0, "red"),
        (3, 4.0, None, 7.0, "blue"),
        (4, nan, 4, 7.0, None),
        (5, 6.0, 4, 7.0, "green"),
    ]
    return create_local_df(
        spark, rows, "id bigint, x double, n int, c double, g string"
    )


@pytest.fixture
def mixed(spark):
    return spark.range(0, 400, 1, 4).selectExpr(
        "id",
        "IF(id % 11 = 0, NULL, INT(id % 13)) AS visits",
        "IF(id % 3 = 0, 'hot', concat('level', id % 40)) AS skewed",
        "CASE id % 17 WHEN 0 THEN NULL WHEN 1 THEN DOUBLE('NaN') ELSE sin(id) * 50 END AS balance",
        "concat('name', id) AS name",
        "element_at(array('a', 'B', NULL, 'unknown'), INT(id % 4) + 1) AS letter",
    )


def test_vectors_match_expected_values(colours, any_size):
    expected = [
        [1, 0, 0, 1.414214, 0, 0.769800],
        [1, 0, 0, 2.828427, 0, 1.539601],
        [0, 1, 0, 2.828427, 0, 2.116951],
        [0, 0, 0, 2.828427, 0, 3.079201],
        [0, 0, 1, 4.242641, 0, 3.079201],
    ]
    features_df = featurize(colours, UNGATED_SETTINGS)
    np.testing.assert_allclose(
        collect_feature_vectors(features_df), expected, atol=1e-6
    )
    slot_rows = sorted(explode_slots(features_df, "features", "id").collect())
    np.testing.assert_allclose(
        [row.value for row in slot_rows], np.ravel(expected), atol=1e-6
    )
    assert sorted(explode_nonzero_slots(features_df, "features", "id").collect()) == [
        row for row in slot_rows if row.value
    ]


def test_vectors_match_mllib_pipeline(mixed, any_size):
    stages = [
        Imputer(inputCols=["balance", "visits"], outputCols=["b", "v"]),
        VectorAssembler(inputCols=["b", "v"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="numbers"),
        StringIndexer(inputCols=["skewed", "letter"], outputCols=["s", "l"]),
        OneHotEncoder(inputCols=["s", "l"], outputCols=["s_hot", "l_hot"]),
        VectorAssembler(inputCols=["s_hot", "l_hot", "numbers"], outputCol="features"),
    ]
    prepared_df = mixed.withColumn("visits", col("visits").cast("double")).fillna(
        "unknown"
    )
    expected = (
        Pipeline(stages=stages)
        .fit(prepared_df)
        .transform(prepared_df)
        .orderBy("id")
        .collect()
    )
    np.testing.assert_allclose(
        collect_feature_vectors(featurize(mixed)),
        [row.features.toArray() for row in expected],
        rtol=1e-11,
    )


def test_vectors_are_compatible_with_mllib(mixed):
    assert len(KMeans(k=2, maxIter=1).fit(featurize(mixed)).clusterCenters()) == 2


def test_tied_levels_sort_by_utf8_bytes_and_are_not_parsed_as_sql(spark, any_size):
    levels = [
        "a",
        "B",
        "\U0001f31f",
        "～",
        " ",
        "it's",
        "\\",
        "${spark.master}",
        "é",
        "é",
    ]
    df = create_local_df(spark, enumerate(levels), "id bigint, text string")
    coding = FeatureCoding.fit(df, UNGATED_SETTINGS)
    sorted_levels = sorted(levels, key=str.encode)
    assert [
        row.level_text for row in coding.layout(spark).orderBy("slot").collect()
    ] == sorted_levels[:-1]
    np.testing.assert_array_equal(
        collect_feature_vectors(coding.transform(df)),
        np.equal.outer(levels, sorted_levels[:-1]),
    )


def test_rows_with_unseen_levels_are_dropped_or_encoded_as_zeros(
    spark, colours, any_size
):
    coding = FeatureCoding.fit(colours.select("id", "g"), UNGATED_SETTINGS)
    new_df = create_local_df(
        spark, [(1, "blue"), (2, "Blue"), (3, ""), (4, "pink")], "id bigint, g string"
    )
    assert sorted(row.id for row in coding.transform(new_df).collect()) == [1, 3]
    assert collect_feature_vectors(coding.transform(new_df, skip_unseen=False)).sum(
        axis=1
    ).tolist() == [1, 0, 0, 0]


def test_unseen_report_separately_counts_rows_with_one_unseen_level(spark, any_size):
    train_df = create_local_df(
        spark, [("a", "x"), ("b", "y")], "left string, right string"
    )
    new_df = create_local_df(
        spark,
        [("a", "x"), ("c", "x"), ("c", "x"), ("c", None)],
        "left string, right string",
    )
    train_vocabulary = FeatureCoding.fit(train_df, UNGATED_SETTINGS).vocabulary
    assert sorted(find_unseen_levels(new_df, train_vocabulary).collect()) == [
        ("left", "c", 3, 2),
        ("right", "unknown", 1, 0),
    ]
    assert find_unseen_levels(train_df, train_vocabulary).isEmpty()


def test_drift_means_match_feature_vector_means(mixed, any_size):
    new_df = mixed.where("id % 5 < 2").withColumn("letter", lower("letter"))
    drift = slot_drift(new_df, FeatureCoding.fit(mixed)).orderBy("slot").toPandas()
    np.testing.assert_allclose(
        drift.old_mean, build_feature_matrix(mixed.toArrow()).mean(axis=0)
    )
    np.testing.assert_allclose(
        drift.new_mean,
        build_feature_matrix(new_df.toArrow(), fitted=mixed.toArrow()).mean(axis=0),
    )


def test_drift_is_null_for_empty_batch(mixed):
    assert {
        row.new_mean
        for row in slot_drift(mixed.limit(0), FeatureCoding.fit(mixed)).collect()
    } == {None}


def test_target_and_passthrough_are_excluded_from_features(spark):
    df = create_local_df(
        spark,
        [(1, 7, None, 1.0), (2, None, "", 3.0)],
        "id int, grade int, tag string, x double",
    )
    grade_target_df = featurize(df, FeatureSettings("grade", ["id"])).drop("features")
    assert grade_target_df.dtypes[:2] == [("id", "int"), ("grade", "double")]
    assert sorted(grade_target_df.collect()) == [
        (1, 7.0, "unknown", 1.0),
        (2, None, "unknown", 3.0),
    ]
    tag_target_df = featurize(df, FeatureSettings("tag", ["id"]))
    assert [row.tag for row in tag_target_df.orderBy("id").collect()] == [None, ""]
    assert Manifest.of(tag_target_df).roles.result_columns == [
        "id",
        "x",
        "grade",
        "tag",
    ]


@pytest.mark.parametrize(
    "settings", [FeatureSettings("G"), FeatureSettings(passthrough=["key"])]
)
def test_rejects_unknown_column_name(colours, settings):
    with pytest.raises(ValueError, match="no column named"):
        featurize(colours, settings)


def test_other_numeric_types_are_ignored_unless_opted_in(spark):
    rows = [
        (1, 2**40, 0.1, Decimal("1.50"), True, [1]),
        (2, 2**41, 0.3, Decimal("4.50"), False, None),
    ]
    schema = "id bigint, big bigint, rate float, price decimal(4,2), ok boolean, tags array<int>"
    df = create_local_df(spark, rows, schema)
    assert Manifest.of(featurize(df)).width == 0
    opted_in_df = featurize(
        df, FeatureSettings(passthrough=["id"], number_types=ALL_NUMBER_TYPES)
    )
    np.testing.assert_allclose(
        collect_feature_vectors(opted_in_df)[0], np.sqrt([2, 0.5, 0.5]), rtol=1e-6
    )


def test_all_null_and_single_level_columns_are_excluded_from_features(spark):
    df = spark.range(10).selectExpr(
        "id", "DOUBLE(NULL) AS lost", "'same' AS country", "DOUBLE(id) AS x"
    )
    with pytest.warns(ColumnLeftOutWarning, match="lost"):
        assert collect_feature_vectors(featurize(df)).shape == (10, 1)


def test_single_row_scales_to_zeros(colours):
    assert collect_feature_vectors(featurize(colours.where("id = 1"))).tolist() == [
        [0, 0, 0]
    ]


def test_empty_input_returns_empty_dataframe(colours):
    with pytest.warns(ColumnLeftOutWarning):
        assert featurize(colours.limit(0)).isEmpty()


def test_rejects_infinite_values(spark):
    with pytest.raises(ValueError, match="infinite"):
        featurize(create_local_df(spark, [(1.0,), (inf,)], "x double"))


def test_preserves_column_names_with_special_characters_or_internal_collisions(
    spark, any_size
):
    column_names = [
        "id",
        "Sepal.Length",
        "scaled",
        "category",
        "Features",
        "a `b` ",
        "category_indexed",
    ]
    df = spark.range(6).selectExpr(
        "id",
        "id / 2",
        "id / 3",
        "STRING(id % 2)",
        "id / 4",
        "STRING(id % 3)",
        "INT(id)",
    )
    features_df = featurize(
        df.toDF(*column_names), UNGATED_SETTINGS, keep_intermediate=True
    )
    assert features_df.columns[: len(column_names)] == column_names
    assert len({name.lower() for name in features_df.columns}) == len(
        features_df.columns
    )
    np.testing.assert_array_equal(
        collect_feature_vectors(features_df),
        collect_feature_vectors(featurize(df.toDF("id", *"abcdef"), UNGATED_SETTINGS)),
    )
    assert (
        FeatureCoding.fit(df.toDF(*column_names), UNGATED_SETTINGS)
        .transform(df.toDF(*column_names))
        .count()
        == 6
    )


def test_intermediate_columns_are_kept_on_request(colours):
    assert featurize(colours, UNGATED_SETTINGS).columns == [
        *colours.columns,
        "features",
    ]
    row = (
        featurize(colours, UNGATED_SETTINGS, keep_intermediate=True)
        .where("id = 3")
        .first()
    )
    assert (row.n, row.n_imputed, row.g_indexed) == (None, 2.75, 1.0) and isinstance(
        row.g_indexed, float
    )
    assert list(row.imputed) == [4, 7, 2.75]
    assert row.scaled == row.numeric and row.category == row.g_indexed_encoded
    assert list(row.features) == [*row.category, *row.numeric]


def test_narrow_tables_are_encoded_without_python_udf_join_or_shuffle(mixed):
    plan = get_physical_plan(featurize(mixed))
    assert not any(operator in plan for operator in ("Python", "Join", "Exchange"))


def test_job_count_is_independent_of_column_count(spark):
    def count_fit_jobs(columns_per_type):
        columns = [
            f"{sql_type}(id % 3) AS {sql_type}_{i}"
            for sql_type in ("STRING", "INT")
            for i in range(columns_per_type)
        ]
        spark.sparkContext.setJobGroup(f"fit-{columns_per_type}", "")
        FeatureCoding.fit(spark.range(100).selectExpr(*columns))
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"fit-{columns_per_type}"
            )
        )

    assert count_fit_jobs(40) == count_fit_jobs(2) > 0
