"""Tests for reading and writing CSV. The malformed CSV samples are synthetic."""

from datetime import date, datetime
from itertools import product
from math import nan

import pytest
from pyspark.sql.types import StructType

from segmill.runtime import create_local_df
from segmill.sources import uploads
from segmill.sources.csv_files import (
    read_csv,
    read_csv_with_schema,
    read_exported_csv,
    overwrite_csv,
)
from segmill.sources.files import Folder
from tests.support import assert_same_rows, make_lines_table


@pytest.fixture(params=["joined by the file system", "copied by a task"])
def any_joining(request, monkeypatch):
    if request.param == "copied by a task":
        monkeypatch.setattr(Folder, "can_concatenate", lambda _: False)


@pytest.mark.parametrize("single_file", [False, True])
def test_export_round_trips_special_characters(
    spark, tmp_path, any_joining, single_file
):
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product('a,"\\\n\r #', repeat=length)
    ]
    texts += ["", "NA", "\U0001f642 ", "x" * 20_000]
    schema = "first string, id bigint, last string"
    df = create_local_df(
        spark, [(text, i, text) for i, text in enumerate(texts)], schema
    )
    overwrite_csv(df, str(tmp_path), single_file=single_file)
    trimmed = [text.strip(" \r\n") or None for text in texts]
    expected_df = create_local_df(
        spark, [(text, i, text) for i, text in enumerate(trimmed)], schema
    )
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    assert_same_rows(
        read_exported_csv(
            small_partition_session, str(tmp_path), expected_df.schema
        ).toArrow(),
        expected_df.toArrow(),
    )


def test_single_file_export_overwrites_part_files(spark, tmp_path, any_joining):
    values = [(1, 0.1 + 0.2, " a "), (2, nan, " "), (3, None, None)]
    df = create_local_df(spark, values, "id int, x double, `text ` string")
    overwrite_csv(df, str(tmp_path))
    assert len(list(tmp_path.glob("*.csv"))) > 1
    overwrite_csv(df, str(tmp_path), single_file=True)
    (csv_file,) = tmp_path.glob("*.csv")
    header, *records = csv_file.read_text().splitlines()
    assert header == "id,x,text "
    assert sorted(records) == ["1,0.30000000000000004,a", "2,NaN,", "3,,"]
    assert (tmp_path / "_SUCCESS").exists()


@pytest.mark.parametrize("row_count", [0, 100])
def test_single_file_export_runs_in_parallel_without_shuffle(
    spark, tmp_path, row_count
):
    tracker = spark.sparkContext.statusTracker()
    job_group = f"export of {row_count}"
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    overwrite_csv(
        spark.range(0, 100, 1, 5).filter(f"id < {row_count}"),
        str(tmp_path),
        single_file=True,
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    (stage_id,) = tracker.getJobInfo(max(tracker.getJobIdsForGroup(job_group))).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == 5
    success_marker, csv_file = sorted(
        path for path in tmp_path.iterdir() if not path.name.startswith(".")
    )
    assert success_marker.name == "_SUCCESS" and csv_file.read_text().split() == [
        "id",
        *map(str, range(row_count)),
    ]


def test_write_csv_folder_preserves_uploaded_records(spark):
    files = {
        ("d", 7): ["p,q", "3,c,surplus", "", "4"],
        ("d", 2): ["a,b", "1,NA", "1,NA", r'2,"x, \"y\""'],
        ("e", 1): ["z", "9"],
    }
    df = read_csv(
        spark,
        uploads.write_csv_folder(make_lines_table(spark, files).repartition(5), "d"),
    )
    assert df.dtypes == [("a", "int"), ("b", "string")]
    assert sorted(df.collect()) == [
        (1, "NA"),
        (1, "NA"),
        (2, 'x, "y"'),
        (3, "c"),
        (4, None),
    ]


def test_header_only_dataset_keeps_columns_and_unknown_dataset_raises(spark):
    lines_df = make_lines_table(spark, {("d", 1): ["a,b"]})
    df = read_csv(spark, uploads.write_csv_folder(lines_df, "d"))
    assert df.columns == ["a", "b"] and df.isEmpty()
    with pytest.raises(ValueError, match="no file with a header"):
        uploads.write_csv_folder(lines_df, "other")


def test_malformed_fields_are_individually_nulled_and_counted(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "id,n,x,day,at,ok,text\n"
        "1,+5,1e2,2024-02-29,2024-03-31 02:30:00,TRUE,NA,surplus\n"
        "2,2147483648,1d,2023-02-29,2024-01-01,yes, \n"
        "3, 5,Infinity\n"
    )
    schema = StructType.fromDDL(
        "id int, n int, x double, day date, at timestamp_ntz, ok boolean, text string"
    )
    assert sorted(
        read_csv_with_schema(spark, str(tmp_path), schema, misfits="bad").collect()
    ) == [
        (1, 5, 100.0, date(2024, 2, 29), datetime(2024, 3, 31, 2, 30), True, "NA", 0),
        (2, None, None, None, None, None, " ", 5),
        (3, None, None, None, None, None, None, 2),
    ]
