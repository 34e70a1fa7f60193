"""Tests for journals, incremental tables, model persistence and scratch folders."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from segmill import (
    FeatureCoding,
    ModelSettings,
    Segmenter,
    load_coding,
    load_segmenter,
    save_coding,
    save_segmenter,
)
from segmill.sources.files import Folder
from segmill.sources.incremental import Delivery, IncrementalTable
from segmill.sources.journal import Journal
from segmill.sources.scratch import create_scratch_folder, working_tables


def summed(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def make_ones_table(spark, row_count):
    return spark.range(0, row_count, 1, 1).selectExpr("id", "1L AS n")


def test_reopened_journal_returns_latest_entry(spark, tmp_path):
    assert Journal(spark, str(tmp_path)).latest() is None
    for number in range(10):
        Journal(spark, str(tmp_path)).append({"number": number})
        assert Journal(spark, str(tmp_path)).latest() == {"number": number}


def test_journal_rejects_conflicting_append(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    first_writer.append({"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.append({"by": "second"})
    assert Journal(spark, str(tmp_path)).latest() == {"by": "first"}


def test_small_batches_are_compacted_without_rewriting_base_files(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), summed, max_parts=3)
    table.merge(Delivery("base"), make_ones_table(spark, 50_000))
    base_files = set(table.read().inputFiles())
    for batch_id in range(6):
        assert table.merge(Delivery("feed", batch_id), make_ones_table(spark, 2))
        assert not table.merge(Delivery("feed", batch_id), make_ones_table(spark, 2))
    stored_df = IncrementalTable(spark, str(tmp_path), summed).read()
    assert dict(stored_df.groupBy("n").count().collect()) == {7: 2, 1: 49_998}
    assert base_files < set(stored_df.inputFiles())
    assert len({Path(file_uri).parent for file_uri in stored_df.inputFiles()}) <= 3
    assert len(list(tmp_path.glob("data-*"))) <= 5


def test_merge_interrupted_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    IncrementalTable(spark, str(tmp_path), summed).merge(
        Delivery("base"), make_ones_table(spark, 1)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "append", fail_commit)
        IncrementalTable(spark, str(tmp_path), summed).merge(
            Delivery("next"), make_ones_table(spark, 1)
        )
    reopened_table = IncrementalTable(spark, str(tmp_path), summed)
    assert reopened_table.read().collect() == [(0, 1)]
    assert reopened_table.merge(Delivery("next"), make_ones_table(spark, 1))
    assert reopened_table.read().collect() == [(0, 2)]


@pytest.mark.parametrize(
    "levels, settings",
    [
        (3, ModelSettings("KMeans", k=3)),
        (3, ModelSettings("GMM", k=2)),
        (140, ModelSettings("KMeans", k=3)),
        (140, ModelSettings("GMM", k=2, principal_components=2)),
    ],
)
def test_loaded_model_predictions_match_fitted_model(spark, tmp_path, levels, settings):
    df = spark.range(0, 1000, 1, 2).selectExpr(
        "id", f"STRING(id % {levels}) AS code", "id % 2 + sin(id) / 9 AS x"
    )
    model = Segmenter.fit(df, settings)
    save_segmenter(spark, model, str(tmp_path))
    scored_df = load_segmenter(spark, str(tmp_path)).predict(df)
    assert scored_df.columns == [*df.columns, "prediction"]
    assert all(str(tmp_path) in file_uri for file_uri in scored_df.inputFiles())
    assert sorted(scored_df.collect()) == sorted(model.predict(df).collect())


def test_save_coding_replaces_previous_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_coding(spark, str(tmp_path))
    for row_count in (5, 9):
        coding = FeatureCoding.fit(spark.range(row_count).selectExpr("id / 3 AS x"))
        save_coding(spark, coding, str(tmp_path))
        assert load_coding(spark, str(tmp_path)) == coding
    with pytest.raises(ValueError, match="no model"):
        load_segmenter(spark, str(tmp_path))


def test_cleanup_removes_working_tables_and_preserves_unmanaged_folders(
    spark, tmp_path
):
    with working_tables(spark, "test") as materialise:
        (file_uri,) = materialise(make_ones_table(spark, 3)).inputFiles()
        assert Path(file_uri.removeprefix("file://")).exists()
    assert not Path(file_uri.removeprefix("file://")).exists()
    (tmp_path / "data-foreign").mkdir()
    Folder(spark, str(tmp_path)).remove_own("data-foreign")
    assert (tmp_path / "data-foreign").exists()


def test_scratch_folders_are_unique_and_require_checkpoint_dir_on_cluster(spark):
    assert create_scratch_folder(spark, "test") != create_scratch_folder(spark, "test")
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "test")
