"""Tests for running the multi-stage job and resuming it after changes or failures."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, lit

from segmill import (
    FeatureSettings,
    JobPaths,
    ModelSettings,
    UnfinishedError,
    feature_stage,
    read_result,
    run_job,
    train_stage,
)
from segmill.plans import stages
from segmill.sources.tables import replace_table

MODEL_SETTINGS = ModelSettings("KMeans", k=2)
FEATURE_SETTINGS = FeatureSettings("label", ("id",))


def write_upload(directory, filename, ids):
    records = (
        f"{i},{i % 4 * 10}.5,{'north' if i % 4 < 2 else ''},{i % 2}" for i in ids
    )
    Path(directory, filename).write_text(
        "\n".join(["id,Petal.Length,zone,label", *records])
    )


def get_modification_times(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


@pytest.fixture
def paths(tmp_path):
    (tmp_path / "uploads").mkdir()
    write_upload(tmp_path / "uploads", "first.csv", range(40))
    return JobPaths.under(str(tmp_path), str(tmp_path / "uploads"))


@pytest.fixture
def resume(spark, paths):
    return partial(
        run_job,
        spark,
        paths,
        model=MODEL_SETTINGS,
        features=FEATURE_SETTINGS,
        resume=True,
    )


def test_resume_is_idempotent(spark, paths, resume, tmp_path):
    assert resume().stages_run == ["ingest", "features", "train"]
    mtimes_before = get_modification_times(tmp_path)
    rerun = resume()
    assert (rerun.stages_run, rerun.record_count) == (
        [],
        40,
    ) and get_modification_times(tmp_path) == mtimes_before
    result_df = read_result(spark, paths.result)
    assert result_df.columns == ["id", "Petal.Length", "zone", "label", "prediction"]
    assert result_df.filter("id = 3").first()[:4] == (3, 30.5, "unknown", 1.0)
    assert resume(resume=False).stages_run == ["ingest", "features", "train"]


def test_resume_reruns_only_stages_downstream_of_a_change(spark, paths, resume):
    resume()
    assert resume(model=replace(MODEL_SETTINGS, k=4)).stages_run == ["train"]
    assert read_result(spark, paths.result).select("prediction").distinct().count() == 4
    assert resume(features=FeatureSettings("zone", ("id",))).stages_run == [
        "features",
        "train",
    ]
    write_upload(paths.csv, "second.csv", range(40, 50))
    assert resume().stages_run == ["ingest", "features", "train"]
    assert read_result(spark, paths.result).count() == 50


def test_resume_reruns_failed_stage_without_source_csv(
    spark, paths, resume, monkeypatch
):
    def failing_replace_table(df, path):
        return replace_table(
            df.filter(assert_true(col("id") < 30, "disk full").isNull()), path
        )

    stages.ingest_stage(spark, paths.csv, paths.staged)
    with monkeypatch.context() as patched, pytest.raises(Exception, match="disk full"):
        patched.setattr(stages, "replace_table", failing_replace_table)
        resume()
    with pytest.raises(FileNotFoundError):
        read_result(spark, paths.result)
    staged_mtimes = get_modification_times(paths.staged)
    Path(paths.csv).rename(f"{paths.csv}-archived")
    assert resume().stages_run == ["features", "train"]
    assert get_modification_times(paths.staged) == staged_mtimes
    assert sorted(row.id for row in read_result(spark, paths.result).collect()) == list(
        range(40)
    )


def test_modified_file_with_same_name_and_size_reruns_all_stages(spark, paths, resume):
    resume()
    upload_path = Path(paths.csv, "first.csv")
    upload_path.write_text(upload_path.read_text().replace("30.5", "77.5"))
    assert resume().stages_run == ["ingest", "features", "train"]
    assert read_result(spark, paths.result).filter("id = 3").first()[1] == 77.5
    assert resume().stages_run == []


@pytest.mark.parametrize("lost", ["_SUCCESS", "_receipt.json"])
def test_standalone_stage_rejects_incomplete_input_and_preserves_output(
    spark, paths, resume, lost
):
    resume()
    for stage, input_path, output_path, settings in [
        (feature_stage, paths.staged, paths.features, FEATURE_SETTINGS),
        (train_stage, paths.features, paths.result, MODEL_SETTINGS),
    ]:
        Path(input_path, lost).unlink()
        mtimes_before = get_modification_times(output_path)
        with pytest.raises(UnfinishedError):
            stage(spark, input_path, output_path, settings, reuse=True)
        assert get_modification_times(output_path) == mtimes_before


def test_feature_stage_accepts_plain_parquet_copy_of_staged_table(
    spark, paths, resume, tmp_path
):
    resume()
    spark.read.parquet(paths.staged).write.parquet(str(tmp_path / "plain"))
    (tmp_path / "plain" / "_SUCCESS").unlink()
    assert (
        feature_stage(
            spark, str(tmp_path / "plain"), paths.features, FEATURE_SETTINGS
        ).facts["width"]
        == 2
    )


@pytest.mark.parametrize("note", ["one line", "two\nlines"])
def test_stage_report_records_whether_result_has_line_breaks(spark, paths, note):
    spark.range(9).select(
        (col("id") / 2).alias("x"), lit(note).alias("note")
    ).write.parquet(paths.staged)
    feature_stage(spark, paths.staged, paths.features)
    report = train_stage(
        spark, paths.features, paths.result, MODEL_SETTINGS, single_file=True
    )
    assert report.facts["line_breaks"] == ("\n" in note)
    assert [row.note for row in read_result(spark, paths.result).collect()] == [
        note
    ] * 9


def test_train_stage_rejects_table_without_feature_metadata(spark, paths, resume):
    stages.ingest_stage(spark, paths.csv, paths.features)
    with pytest.raises(ValueError, match="not a feature table"):
        train_stage(spark, paths.features, paths.result, MODEL_SETTINGS)
    assert "features" in resume().stages_run


@pytest.mark.parametrize(
    "target, reason", [("Label", "no column named"), ("zone", "among its features")]
)
def test_invalid_target_preserves_existing_result(spark, paths, resume, target, reason):
    resume()
    mtimes_before = get_modification_times(paths.result)
    with pytest.raises(ValueError, match=reason):
        train_stage(spark, paths.features, paths.result, MODEL_SETTINGS, target=target)
    assert get_modification_times(paths.result) == mtimes_before


def test_rejects_output_path_overlapping_input(spark, paths, tmp_path):
    with pytest.raises(ValueError, match="overlap"):
        run_job(
            spark,
            replace(paths, result=str(tmp_path)),
            MODEL_SETTINGS,
            FEATURE_SETTINGS,
        )
    assert Path(paths.csv, "first.csv").exists()
