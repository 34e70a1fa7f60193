"""Tests for the command-line interface."""

import json

import pytest

from segmill import read_result
from segmill.cli import main


def test_running_stages_individually_completes_pipeline(spark, tmp_path, capsys):
    csv_path, staging_path, features_path, result_path = (
        str(tmp_path / name) for name in ("in.csv", "staged", "features", "result")
    )
    (tmp_path / "in.csv").write_text("id,x,label\n1,0.5,7\n2,0.6,7\n3,9.0,8\n")
    train_args = ["--algorithm", "KMeans", "--k", "2", "--single-file"]
    main(["ingest", csv_path, staging_path])
    main(["features", staging_path, features_path, "--passthrough", "id"])
    main(["train", features_path, result_path, *train_args])
    main(
        [
            "run",
            csv_path,
            staging_path,
            features_path,
            result_path,
            "--passthrough",
            "id",
            "--resume",
            *train_args,
        ]
    )
    assert list(map(json.loads, capsys.readouterr().out.splitlines())) == [
        {"ran": True, "record_count": 3},
        {"ran": True, "width": 1},
        {"ran": True},
        {"stages_run": [], "record_count": 3},
    ]
    first, second, third = (
        row.prediction for row in sorted(read_result(spark, result_path).collect())
    )
    assert first == second != third


@pytest.mark.parametrize("mistake", [["--k", "1"], ["--algorithm", "kmeans"]])
def test_invalid_arguments_exit_before_spark_starts(mistake):
    with pytest.raises(SystemExit, match="2"):
        main(["train", "features", "result", *mistake])
