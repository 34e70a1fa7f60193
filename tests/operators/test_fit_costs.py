"""Tests for the cost of model fitting: data collected to the driver and resource usage in tasks."""

import pickle
import subprocess
import sys
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD, cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from segmill import featurize
from segmill.functions.vectors import to_list_array, to_matrix
from segmill.operators import em, kmeans, points
from segmill.operators.assembly import Scale, assemble
from segmill.operators.centres import Centres
from segmill.operators.vocabulary import Vocabulary
from segmill.sources import scratch
from tests.support import make_gaussian_blobs, make_unscaled_features

RUN_TASKS_SCRIPT = """
import pickle, sys

for task, items in pickle.load(sys.stdin.buffer):
    assert all(task(0, iter(items)))
print(*sorted({"pandas", "pyarrow"} & set(sys.modules)))
"""


@pytest.fixture
def collected_bytes(spark, monkeypatch):
    """Record the pickled size in bytes of each RDD or DataFrame collect() result during a test."""
    sizes = []
    for cls in (RDD, type(spark.range(0))):

        def collect(self, original=cls.collect):
            sizes.append(len(pickle.dumps(result := original(self))))
            return result

        monkeypatch.setattr(cls, "collect", collect)
    return sizes


def make_high_cardinality_features(spark, num_rows, num_levels, num_partitions):
    columns = f"STRING(id % {num_levels}) AS code", "id % 3 * 4 + sin(id) AS x"
    return featurize(spark.range(0, num_rows, 1, num_partitions).selectExpr(*columns))


def test_large_vocabulary_fit_collects_a_small_multiple_of_model_size(
    spark, collected_bytes, monkeypatch
):
    features_df = make_high_cardinality_features(spark, 80_000, 10_000, 4)
    stopping = points.Stopping(2, 0)
    fit = em.fit_diagonal_mixture(features_df, 10, 3, stopping)
    assert sum(collected_bytes) < 8 * fit.mixture.means.nbytes
    monkeypatch.setattr(points, "_COLLECTED_BYTES", 2**40)
    unmerged_fit = em.fit_diagonal_mixture(features_df, 10, 3, stopping)
    assert fit.cluster_rows == unmerged_fit.cluster_rows
    np.testing.assert_allclose(
        fit.mixture.means, unmerged_fit.mixture.means, atol=1e-12
    )


def test_block_size_scales_with_vocabulary_and_preserves_row_count(spark):
    with points.cached_points(
        make_high_cardinality_features(spark, 700_000, 100_000, 2)
    ) as cached:
        count_pass = points.AggregationPass(
            lambda block: (len(block.numbers), [len(block.numbers)]), ()
        )
        row_count, block_sizes = cached.aggregate(count_pass, 16)
    assert row_count == 700_000 and np.median(block_sizes) >= 100_000 // 8


def test_wide_covariances_are_collected_once_regardless_of_iteration_count(
    spark, collected_bytes
):
    features_df = make_unscaled_features(
        spark, make_gaussian_blobs([500, 500], 260, gap=1)[0]
    )
    fit = em.fit_mixture(features_df, 4, 3, points.Stopping(3, -1))
    assert fit.iterations == 3
    assert sum(collected_bytes) < 1.5 * fit.mixture.covariances.nbytes


def test_storage_backed_fits_match_collected_fits_and_clean_up(
    spark, monkeypatch, tmp_path
):
    features_df = make_unscaled_features(spark, make_gaussian_blobs([600, 300], 2)[0])
    runs = [(2, 3), (4, 4)]
    stopping = points.Stopping(5, 0.01)
    collected_fits = em.fit_mixture_runs(features_df, runs, stopping)
    assert collected_fits[0].iterations < collected_fits[1].iterations
    monkeypatch.setattr(em, "_MOST_COLLECTED_CELLS", 0)
    monkeypatch.setattr(points, "FAN_IN", 2)
    monkeypatch.setattr(scratch, "_shared_folder", lambda spark: str(tmp_path))
    for actual, expected in zip(
        em.fit_mixture_runs(features_df, runs, stopping), collected_fits, strict=True
    ):
        assert (actual.iterations, actual.cluster_rows) == (
            expected.iterations,
            expected.cluster_rows,
        )
        assert actual.log_likelihood == pytest.approx(
            expected.log_likelihood, rel=1e-12
        )
        np.testing.assert_allclose(
            actual.mixture.covariances, expected.mixture.covariances
        )
    assert (
        not list(tmp_path.iterdir()) and not spark.sparkContext._jsc.getPersistentRDDs()
    )


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_wide_batch_is_encoded_and_scored_in_less_memory_than_a_dense_copy(
    spark, monkeypatch
):
    udf_funcs = []
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: udf_funcs.append(func)
        or (lambda *columns: lit(0)),
    )
    matrix = np.random.default_rng(0).poisson(0.2, size=(10_000, 700)).astype(float)
    df = spark.range(1).selectExpr(*(f"0 AS cell_{i}" for i in range(700)))
    assemble(df, Vocabulary(), [], [Scale(name, 0.0, 2.0) for name in df.columns])
    Centres(np.ones((1, 700))).with_distances(df, "features", "distances")
    vectors, encoding_peak = measure_peak_memory(
        udf_funcs[0],
        pa.array([[]] * 10_000, pa.list_(pa.int32())),
        to_list_array(matrix),
    )
    distances, scoring_peak = measure_peak_memory(udf_funcs[1], vectors)
    np.testing.assert_array_equal(to_matrix(vectors, 700), matrix / 2)
    np.testing.assert_allclose(
        distances.flatten(), np.square(matrix / 2 - 1).sum(axis=1)
    )
    assert encoding_peak < matrix.nbytes and scoring_peak < matrix.nbytes / 3


def test_task_reads_blocks_through_a_single_python_worker(spark):
    with points.cached_points(make_unscaled_features(spark, [[0], [1], [5]])) as cached:
        assert cached.blocks.map(len).toDebugString().count(b"PythonRDD[") == 1


def get_heavy_imports_during_fit(run_fit, monkeypatch):
    """Replay all passes of a small fit in a subprocess and return which of pandas and pyarrow it imports."""
    tasks = []
    original_run_passes = points._run_passes

    def run_passes(blocks, *args):
        def collect(rdd, original_collect=RDD.collect):
            tasks.append((rdd.func, list(map(tuple, original_collect(blocks)))))
            return original_collect(rdd)

        with monkeypatch.context() as patch:
            patch.setattr(RDD, "collect", collect)
            return original_run_passes(blocks, *args)

    monkeypatch.setattr(points, "_run_passes", run_passes)
    run_fit()
    assert tasks
    return subprocess.check_output(
        [sys.executable, "-c", RUN_TASKS_SCRIPT], input=cloudpickle.dumps(tasks)
    ).split()


def test_kmeans_passes_do_not_import_pandas_or_pyarrow(spark, monkeypatch):
    features_df = make_unscaled_features(spark, [[0], [1], [5]], partitions=1)
    assert not get_heavy_imports_during_fit(
        lambda: kmeans.fit_kmeans(features_df, 2, 3), monkeypatch
    )


def test_shared_mixture_passes_do_not_import_pandas_or_pyarrow(spark, monkeypatch):
    features_df = make_unscaled_features(spark, [[0], [1], [5], [9]], partitions=1)
    assert not get_heavy_imports_during_fit(
        lambda: em.fit_mixture_runs(features_df, [(2, 3), (3, 3)]), monkeypatch
    )


def test_one_hot_passes_do_not_import_pandas_or_pyarrow(spark, monkeypatch):
    features_df = make_high_cardinality_features(spark, 100, 4, 1)
    assert not get_heavy_imports_during_fit(
        lambda: kmeans.fit_kmeans(features_df, 3, 3), monkeypatch
    )
