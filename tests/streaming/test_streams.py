"""Tests for streaming jobs with late data, duplicates and batches replayed after a restart."""

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.types import StructType

from segmill import Segmenter, save_segmenter
from segmill.plans.statistics import FeatureStatistics
from segmill.runtime import create_local_df
from segmill.streaming.drifting_centres import StreamingCentres
from segmill.streaming.ingest import start_csv_ingest, start_statistics
from segmill.streaming.replay import split_by_arrival_time
from segmill.streaming.scoring import CurrentSegments, DailySegmentCounts, start_scoring

SCHEMA = "id bigint, owner bigint, happened timestamp_ntz, arrived timestamp_ntz, job string, x double"
OLD = datetime(2020, 1, 1)
MONDAY = datetime(2025, 1, 6, 23, 59)
TUESDAY = datetime(2025, 1, 7)
BATCHES = [
    [
        (1, 7, MONDAY, MONDAY, "a", 0.0),
        (1, 7, MONDAY, MONDAY, "a", 0.0),
        (2, 8, MONDAY, MONDAY, "a", 1.0),
    ],
    [
        (1, 7, MONDAY, MONDAY, "a", 0.0),
        (3, 7, OLD, TUESDAY, "a", 10.0),
        (4, 8, MONDAY, TUESDAY, "a", 12.0),
        (5, 7, TUESDAY, TUESDAY, "unseen", 10.0),
        (6, 9, None, TUESDAY, "a", 0.0),
        (7, None, TUESDAY, TUESDAY, "a", 0.0),
    ],
]


@pytest.fixture
def model_path(spark, tmp_path):
    """Save a model with personas 1 and 2 at x = 0 and x = 10, scaled by a standard deviation of 1."""
    train_df = create_local_df(
        spark, [("a", -1.0), ("a", 0.0), ("a", 1.0)], "job string, x double"
    )
    personas_df = create_local_df(
        spark,
        [(1, "a", 0.0), (2, "a", 10.0)],
        "segment_id bigint, job string, x double",
    )
    save_segmenter(
        spark, Segmenter.from_personas(train_df, personas_df), str(tmp_path / "model")
    )
    return str(tmp_path / "model")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def run_with_crash(start_query, output):
    """Run a stream, delete its new checkpoint commits to simulate a crash after the sink write, then restart it."""
    checkpoint_dir = Path(output, "_checkpoint")
    existing_commits = set(checkpoint_dir.glob("commits/[0-9]*"))
    start_query().awaitTermination()
    first_commit, *later_commits = sorted(
        set(checkpoint_dir.glob("commits/[0-9]*")) - existing_commits
    )
    for log_file in [
        first_commit,
        *later_commits,
        *(checkpoint_dir / "offsets" / commit.name for commit in later_commits),
    ]:
        log_file.unlink()
        log_file.with_name(f".{log_file.name}.crc").unlink(missing_ok=True)
    start_query().awaitTermination()


@pytest.fixture
def feed(spark, tmp_path, output):
    """Return a helper that runs a streaming job on one batch at a time, yielding after each."""

    def run_batches(start_query, batches=BATCHES):
        input_dir = str(tmp_path / "inbox")
        for batch in batches:
            create_local_df(spark, batch, SCHEMA).write.mode("append").parquet(
                input_dir
            )
            yield run_with_crash(
                partial(
                    start_query, spark.readStream.schema(SCHEMA).parquet(input_dir)
                ),
                output,
            )

    return run_batches


def test_csv_ingest_stages_files_exactly_once(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    start_query = partial(
        start_csv_ingest,
        spark,
        str(input_dir),
        StructType.fromDDL("id int, x double"),
        output,
    )
    for name, text in [
        ("a.csv", "id,x\n1,NA\n1,NA\n\n"),
        ("b.csv", "id,x\n2,0.5,surplus\n"),
    ]:
        (input_dir / name).write_text(text)
        run_with_crash(start_query, output)
    assert spark.read.parquet(output).orderBy("id").collect() == [
        (1, None),
        (1, None),
        (2, 0.5),
    ]


def test_scoring_keeps_duplicates_and_skips_unseen_categories(
    spark, feed, model_path, output
):
    list(
        feed(
            partial(
                start_scoring, model_path=model_path, result_path=output, keep=["id"]
            )
        )
    )
    expected = [(1, 1, 0)] * 3 + [(2, 1, 1), (3, 2, 0), (4, 2, 4), (6, 1, 0), (7, 1, 0)]
    assert sorted(spark.read.parquet(output).collect()) == expected


def test_statistics_are_updated_after_each_batch(spark, feed, output):
    values = []
    for batch, _ in zip(BATCHES, feed(partial(start_statistics, path=output))):
        values += [row[-1] for row in batch]
        coding = FeatureStatistics(spark, output).coding()
        assert coding.vocabulary.row_count == len(values)
        assert coding.scales[0].deviation == pytest.approx(np.std(values, ddof=1))


def test_daily_counts_include_late_rows_and_deduplicate(
    spark, feed, model_path, output
):
    daily_counts = DailySegmentCounts(output, "id", "happened", state_partitions=2)
    original_conf = spark.conf.getAll
    monday_row = (date(2025, 1, 6), 1, 2, 0.5)
    expected = [
        [monday_row],
        [
            (OLD.date(), 2, 1, 0),
            monday_row,
            (date(2025, 1, 6), 2, 1, 4),
            (date(2025, 1, 7), 1, 1, 0),
        ],
    ]
    assert [
        sorted(daily_counts.read(spark).collect())
        for _ in feed(partial(daily_counts.start, model_path=model_path))
    ] == expected
    assert len(list(Path(output).glob("_checkpoint/state/0/[0-9]*"))) == 2
    assert spark.conf.getAll == original_conf


def test_daily_counts_handle_arbitrarily_late_rows_and_duplicates(
    spark, feed, model_path, output
):
    later_time = MONDAY + timedelta(days=60)
    pre_epoch_time = datetime(1969, 7, 20)
    event_batches = [
        [(1, MONDAY, MONDAY), (2, later_time, later_time)],
        [
            (1, MONDAY, later_time),
            (3, MONDAY, MONDAY),
            (4, pre_epoch_time, pre_epoch_time),
        ],
    ]
    batches = [
        [
            (key, 7, event_time, arrival_time, "a", 0.0)
            for key, event_time, arrival_time in batch
        ]
        for batch in event_batches
    ]
    daily_counts = DailySegmentCounts(output, "id", "happened")
    list(feed(partial(daily_counts.start, model_path=model_path), batches))
    expected_counts = [(pre_epoch_time, 1), (MONDAY, 2), (later_time, 1)]
    assert sorted(daily_counts.read(spark).collect()) == [
        (day.date(), 1, count, 0) for day, count in expected_counts
    ]
    num_state_partitions = len(list(Path(output).glob("_checkpoint/state/0/[0-9]*")))
    assert num_state_partitions == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_files_per_batch_splits_backlog_into_micro_batches(spark, tmp_path, output):
    spark.range(0, 6, 1, 3).write.csv(str(tmp_path / "inbox"), header=True)
    schema = StructType.fromDDL("id int")
    start_csv_ingest(
        spark, str(tmp_path / "inbox"), schema, output, files_per_batch=1
    ).awaitTermination()
    assert len(list(Path(output).glob("_checkpoint/commits/[0-9]*"))) == 3
    assert spark.read.parquet(output).count() == 6


def test_late_row_does_not_overwrite_newer_row(spark, feed, model_path, output):
    current_segments = CurrentSegments(output, "owner", "id", "happened")
    snapshots = [
        sorted(current_segments.read(spark).collect())
        for _ in feed(partial(current_segments.start, model_path=model_path))
    ]
    assert snapshots == [
        [(7, MONDAY, 1, 1), (8, MONDAY, 2, 1)],
        [(7, MONDAY, 1, 1), (8, MONDAY, 4, 2)],
    ]


def test_streaming_centres_apply_decay_and_process_each_batch_once(
    spark, feed, model_path, output
):
    centres = StreamingCentres(output, model_path, decay=0.5)
    first_state, second_state = (centres.read(spark) for _ in feed(centres.start))
    np.testing.assert_allclose(first_state.segmenter.centres.points, [[1 / 3], [10]])
    np.testing.assert_allclose(
        second_state.segmenter.centres.points, [[0.5 / 4.5], [11]]
    )
    assert list(second_state.weights) == [4.5, 2]
    assert not centres.prime(create_local_df(spark, BATCHES[0], SCHEMA))


def test_split_by_arrival_time_returns_each_row_once_in_order(spark):
    df = spark.range(90).selectExpr(
        "id", "timestamp_seconds(nullif(id, 0) * 3600) AS arrived"
    )
    ids_by_batch = [
        [row.id for row in batch_df.collect()]
        for batch_df in split_by_arrival_time(df, "arrived")
    ]
    assert sum(ids_by_batch, []) == list(range(90)) and min(map(len, ids_by_batch)) > 25
    assert [
        batch_df.count() for batch_df in split_by_arrival_time(df.limit(0), "arrived")
    ] == [0]
