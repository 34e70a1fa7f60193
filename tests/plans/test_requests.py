"""Tests for request validation, request execution and dataset staging."""

from pyspark.sql.functions import udf

from segmill import read_result
from segmill.plans.datasets import stage_datasets, staged_path
from segmill.plans.requests import CHECKS, check_requests, run_requests
from segmill.runtime import create_local_df
from tests.support import make_lines_table

REQUEST_SCHEMA = "request_id bigint, dataset string, algorithm string, k string, random_state string, target_column string"


def test_each_invalid_setting_fails_corresponding_check(spark):
    cases = [
        ((None, None, None, None, None), []),
        (("digits", "KMeans", "+02", str(-(2**63)), ""), []),
        (("digits", "GMM ", "2147483647", "3", "x "), ["algorithm_ok"]),
        (
            ("digits", "GMM", "2147483648", str(2**63), "x"),
            ["k_ok", "random_state_ok", "target_ok"],
        ),
        (
            ("digits", "GMM", "3\n", " 3", "later"),
            ["k_ok", "random_state_ok", "target_ok"],
        ),
        (("digits", "", "٣", "", "label"), ["algorithm_ok", "k_ok", "random_state_ok"]),
        (("Digits", "GMM", "1", "3", ""), ["dataset_ok", "k_ok"]),
        (("other", "GMM", "3", "3", None), ["dataset_ok", "target_ok"]),
    ]
    lines_df = make_lines_table(
        spark, {("digits", 1): ["label,x "], ("digits", 2): ["later,y"]}
    )
    requests_df = create_local_df(
        spark, [(i, *settings) for i, (settings, _) in enumerate(cases)], REQUEST_SCHEMA
    )
    for row, (_, expected_failures) in zip(
        sorted(check_requests(requests_df, lines_df).collect()), cases, strict=True
    ):
        assert [name for name in CHECKS if row[name] is False] == expected_failures
        assert row.runnable is (not expected_failures)


def test_failed_request_does_not_affect_other_requests(spark, tmp_path):
    valid_lines = ["x,y,id", "1,5,1", "2,6,90", "9,9,2"]
    lines_df = make_lines_table(
        spark, {("good", 1): valid_lines, ("featureless", 2): ["flag", "true"]}
    )
    cases = [
        (1, "good", "y"),
        (2, "featureless", ""),
        (3, "good", "z"),
        (4, "good", "x"),
    ]
    requests_df = create_local_df(
        spark,
        [(i, name, "KMeans", "2", None, target) for i, name, target in cases],
        REQUEST_SCHEMA,
    )
    runs = run_requests(
        requests_df, lines_df, str(tmp_path), ids={"good": ["id"]}
    ).collect()
    assert [row[3:7] for row in runs] == [
        ("done", None, 3, 1),
        ("failed", "the table has no column that gives a feature", None, None),
        ("refused", "bad target", None, None),
        ("done", None, 3, 1),
    ]
    assert [sorted(row.cluster_rows or []) for row in runs] == [[1, 2], [], [], [1, 2]]
    assert read_result(spark, runs[0].result_path).columns == [
        "id",
        "x",
        "y",
        "prediction",
    ]
    assert read_result(spark, runs[3].result_path).columns == [
        "id",
        "y",
        "x",
        "prediction",
    ]


def test_unsafe_dataset_names_do_not_escape_staging_directory(spark, tmp_path):
    lines_df = make_lines_table(
        spark,
        {
            ("../up *", 1): ["a,b", "NaN,NA", "1", ","],
            ("../up *", 2): ["a,b"],
            ("", 3): ["c"],
        },
    )
    assert sorted(stage_datasets(lines_df, str(tmp_path)).collect()) == [
        ("", 1, 1, 0, 0),
        ("../up *", 2, 2, 3, 3),
    ]
    assert len(list(tmp_path.iterdir())) == 2
    assert spark.read.parquet(staged_path(str(tmp_path), "../up *")).count() == 3


def test_scan_count_is_independent_of_dataset_count(spark, tmp_path):
    def count_scans(dataset_count):
        rows_read = spark.sparkContext.accumulator(0)
        count_row_udf = udf(
            lambda: rows_read.add(1) or True, "boolean"
        ).asNondeterministic()
        lines_df = make_lines_table(
            spark, {(f"set {i}", i): ["a,b", "1,2"] for i in range(dataset_count)}
        )
        assert (
            stage_datasets(lines_df.filter(count_row_udf()), str(tmp_path)).count()
            == dataset_count
        )
        return rows_read.value / (2 * dataset_count)

    assert count_scans(1) == count_scans(5) == 3
