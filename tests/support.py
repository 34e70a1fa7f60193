"""Assertion helpers and single-machine reference implementations of the library's Spark computations."""

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from segmill.operators.coding import FeatureCoding
from segmill.operators.manifest import Manifest
from segmill.runtime import create_local_df

_CONTROLS_AND_SPACE = "".join(map(chr, range(33)))


def run_duckdb_sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(query))


def read_arrow(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet"))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that column names, types and rows match, ignoring row order. Null and NaN are distinct."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert pc.is_null(actual_col).equals(pc.is_null(expected_col)), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                1e-12,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def build_imputed_matrix(table, columns):
    raw = np.column_stack(
        [table[name].cast(pa.float64()).to_numpy() for name in columns]
    )
    return np.where(np.isnan(raw), np.nanmean(raw, axis=0), raw)


def build_feature_matrix(table, exclude=(), fitted=None, max_levels=np.inf):
    """Encode an Arrow table as a feature matrix, fitting the encoding on ``fitted`` (default: ``table``)."""
    fitted = table if fitted is None else fitted
    fields = [field for field in fitted.schema if field.name not in exclude]
    feature_columns = []
    for name in (field.name for field in fields if field.type == pa.string()):
        counts = Counter(text or "unknown" for text in fitted[name].to_pylist())
        if 100 * len(counts) < 15 * len(fitted) and len(counts) <= max_levels:
            values = np.array(
                [text or "unknown" for text in table[name].to_pylist()], object
            )
            feature_columns += [
                values == level
                for level in sorted(counts, key=lambda text: (-counts[text], text))[:-1]
            ]
    for name in (
        field.name
        for dtype in (pa.float64(), pa.int32())
        for field in fields
        if field.type == dtype
    ):
        train_values, values = (
            pd.Series(source[name].cast(pa.float64()).to_numpy())
            for source in (fitted, table)
        )
        if train_values.count():
            stddev = (
                train_values.fillna(train_values.mean()).std()
                if train_values.nunique() > 1
                else np.inf
            )
            feature_columns.append(values.fillna(train_values.mean()) / stddev)
    return np.column_stack(feature_columns).astype(float)


def squared_distances(points, centres):
    return np.column_stack([((points - centre) ** 2).sum(axis=1) for centre in centres])


def cluster_means(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def within_cluster_sum_of_squares(points, labels):
    """Return the sum of squared deviations from the cluster means for each feature."""
    return sum(
        points[labels == label].var(axis=0) * (labels == label).sum()
        for label in np.unique(labels)
    )


def lloyd_relative_improvement(points, labels):
    """Return the relative reduction in squared error from one more Lloyd iteration."""
    next_labels = squared_distances(points, cluster_means(points, labels)).argmin(
        axis=1
    )
    return (
        1
        - within_cluster_sum_of_squares(points, next_labels).sum()
        / within_cluster_sum_of_squares(points, labels).sum()
    )


def max_explained_variance_ratio(points, labels):
    """Return the highest ratio of between-cluster to total variance among non-constant features."""
    nonconstant_features = points[:, np.ptp(points, axis=0) > 0]
    return (
        1
        - within_cluster_sum_of_squares(nonconstant_features, labels)
        / (nonconstant_features.var(axis=0) * len(nonconstant_features))
    ).max()


def total_explained_variance_ratio(points, labels):
    return 1 - within_cluster_sum_of_squares(points, labels).sum() / (
        points.var(axis=0).sum() * len(points)
    )


def assert_equal_points_agree(points, values):
    _, first_indices, inverse_indices = np.unique(
        points, axis=0, return_index=True, return_inverse=True
    )
    np.testing.assert_array_equal(
        values, values[first_indices][inverse_indices.ravel()]
    )


def weighted_log_densities(points, weights, means, covariances):
    """Return log(weight * density) for each point, with one column per component."""
    columns = []
    for weight, mean, covariance in zip(weights, means, covariances):
        residuals = points - mean
        squared_mahalanobis = (
            residuals * np.linalg.solve(covariance, residuals.T).T
        ).sum(axis=1)
        columns.append(
            np.log(weight)
            - (np.linalg.slogdet(2 * np.pi * covariance)[1] + squared_mahalanobis) / 2
        )
    return np.column_stack(columns)


def posteriors_and_log_densities(points, *parameters):
    log_joint = weighted_log_densities(points, *parameters)
    log_densities = np.logaddexp.reduce(log_joint, axis=1)
    return np.exp(log_joint - log_densities[:, None]), log_densities


def estimate_mixture_parameters(points, posteriors):
    means = np.array(
        [
            np.average(points, axis=0, weights=responsibilities)
            for responsibilities in posteriors.T
        ]
    )
    covariances = np.array(
        [
            np.cov(points.T, aweights=responsibilities, bias=True)
            for responsibilities in posteriors.T
        ]
    )
    return posteriors.mean(axis=0), means, covariances


def adjusted_rand(labels_a, labels_b):
    def count_pairs(counts):
        return sum(count * (count - 1) // 2 for count in counts.values())

    shared_pairs = count_pairs(Counter(zip(labels_a, labels_b)))
    pairs_a = count_pairs(Counter(labels_a))
    pairs_b = count_pairs(Counter(labels_b))
    total_pairs = len(labels_a) * (len(labels_a) - 1) // 2
    denominator = (pairs_a + pairs_b) * total_pairs - 2 * pairs_a * pairs_b
    return (
        2 * (shared_pairs * total_pairs - pairs_a * pairs_b) / denominator
        if denominator
        else 1.0
    )


def normalised_mutual_information(labels_a, labels_b):
    def entropy(values):
        probabilities = np.array(list(Counter(values).values())) / len(labels_a)
        return -(probabilities * np.log(probabilities)).sum()

    mean_entropy = (entropy(labels_a) + entropy(labels_b)) / 2
    return (
        (2 * mean_entropy - entropy(zip(labels_a, labels_b))) / mean_entropy
        if mean_entropy
        else 1.0
    )


def assert_clusters_converged(points, labels, k, gain=0.02):
    """Assert that all ``k`` clusters are used, equal points share a label, and a Lloyd step improves by less than ``gain``."""
    labels = np.asarray(labels)
    assert len(set(labels)) == k
    assert_equal_points_agree(points, labels)
    assert lloyd_relative_improvement(points, labels) < gain


def assert_informative_components(points, labels, k):
    """Assert that labels are in ``range(k)``, match for equal points, and explain over 25% of some feature's variance."""
    labels = np.asarray(labels)
    assert set(labels) <= set(range(k))
    assert_equal_points_agree(points, labels)
    assert max_explained_variance_ratio(points, labels) > 0.25


def validate_and_extract_export(result_df, records, target_col):
    """Assert that an export matches the cleaned input records and return their feature vectors and cluster labels.

    Records with identical exported values but different feature vectors cannot be matched and are not returned.
    """
    exported = result_df.toArrow()
    expected_columns = {}
    for field in exported.schema:
        if field.type == pa.string():
            texts = (
                text or ("" if field.name == target_col else "unknown")
                for text in records[field.name].to_pylist()
            )
            expected_columns[field.name] = pa.array(
                [text.strip(_CONTROLS_AND_SPACE) or None for text in texts], pa.string()
            )
        elif field.name != "prediction":
            expected_columns[field.name] = records[field.name].cast(field.type)
    sort_keys = [(name, "ascending") for name in expected_columns]
    sort_indices = pc.sort_indices(pa.table(expected_columns), sort_keys).to_numpy()
    exported = exported.sort_by(sort_keys)
    assert_same_rows(
        exported.drop_columns("prediction"), pa.table(expected_columns), tolerance=0
    )
    points = build_feature_matrix(records, [target_col])[sort_indices]
    row_keys = pd.Series(map(repr, exported.drop_columns("prediction").to_pylist()))
    is_unambiguous = (
        pd.Series(map(bytes, points)).groupby(row_keys).transform("nunique") == 1
    ).to_numpy()
    return points[is_unambiguous], exported["prediction"].to_numpy()[is_unambiguous]


def collect_feature_vectors(features, key="id"):
    """Collect a DataFrame's feature vectors into a matrix, ordered by ``key``."""
    rows = features.orderBy(key).select(Manifest.of(features).vector).collect()
    return np.array([vector.toArray() for (vector,) in rows])


def make_points_table(spark, points, partitions=3):
    """Create a DataFrame with an ``id`` and one double column per dimension of ``points``."""
    columns = {"id": np.arange(len(points))} | {
        f"x{i}": column for i, column in enumerate(np.transpose(points))
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions, "id")


def make_unscaled_features(spark, points, partitions=3):
    """Create a DataFrame whose feature vectors equal ``points``."""
    df = make_points_table(spark, np.asarray(points, float), partitions)
    return FeatureCoding.fit(df).unscaled().encode(df)


def make_gaussian_blobs(cluster_sizes, width, gap=12.0):
    """Generate well-separated, unit-variance Gaussian blobs and return the points and their cluster labels."""
    rng = np.random.default_rng(7)
    labels = np.repeat(np.arange(len(cluster_sizes)), cluster_sizes)
    return (
        gap * rng.normal(size=(len(cluster_sizes), width))[labels]
        + rng.normal(size=(len(labels), width)),
        labels,
    )


def make_lines_table(spark, files):
    """Create a DataFrame of uploaded lines from ``{(dataset, file_id): lines}``."""
    rows = [
        (*file_key, line_no, text)
        for file_key, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return create_local_df(
        spark, rows, "dataset string, file_id bigint, line_no bigint, line_text string"
    )
