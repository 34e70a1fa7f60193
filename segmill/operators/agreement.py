"""Compare two labellings of the same rows: clustering agreement metrics and cluster id matching."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmill.functions import sql


def agreement_scores(df: DataFrame, cluster_col: str, label_col: str) -> DataFrame:
    """Return one row of ``labelled_rows``, ``purity``, ``adjusted_rand`` and ``nmi``, ignoring unlabelled rows.

    ``nmi`` is the mutual information normalized by the mean of the two entropies. A score with a zero
    denominator is 1, and all scores are null if no rows are labelled. Scores are computed from the
    contingency table and its marginals, which stay distributed; row pairs are never enumerated.
    """
    contingency_df = (
        df.select(
            sql.column(cluster_col).alias("cluster"),
            sql.column(label_col).alias("label"),
        )
        .filter("label IS NOT NULL")
        .groupBy("cluster", "label")
        .count()
    )
    counts_df = contingency_df.groupingSets(
        [["cluster", "label"], ["cluster"], ["label"]], "cluster", "label"
    ).agg(
        F.grouping_id().alias("kind"),
        F.sum("count").alias("n"),
        F.max("count").alias("largest"),
    )
    sum_exprs = [
        f"sum({term}) FILTER (WHERE kind = {grouping_id}) AS {kind}_{measure}"
        for grouping_id, kind in enumerate(["cell", "cluster", "label"])
        for measure, term in {"pairs": "n * (n - 1D) / 2", "logs": "n * ln(n)"}.items()
    ]
    totals_df = counts_df.selectExpr(
        "sum(n) FILTER (WHERE kind = 1) AS total",
        "sum(largest) FILTER (WHERE kind = 1) AS majorities",
        "count_if(kind = 0) AS cell_count",
        *sum_exprs,
    )
    terms_df = totals_df.selectExpr(
        "*",
        "coalesce(cluster_pairs * try_divide(label_pairs, total * (total - 1D) / 2), 0) AS chance_pairs",
        "(cluster_pairs + label_pairs) / 2 AS most_pairs",
        "ln(total) + (cell_logs - cluster_logs - label_logs) / total AS information",
        "ln(total) - (cluster_logs + label_logs) / (2 * total) AS mean_entropy",
    )
    return terms_df.selectExpr(
        "coalesce(total, 0) AS labelled_rows",
        "majorities / total AS purity",
        "IF(most_pairs = chance_pairs, 1D, (cell_pairs - chance_pairs) / (most_pairs - chance_pairs)) AS adjusted_rand",
        "IF(cell_count = 1, 1D, IF(information < 0, 0D, information / mean_entropy)) AS nmi",
    )


def match_cluster_ids(
    df: DataFrame,
    cluster_col: str,
    old_id_col: str,
    cluster_count: int,
    ids: Sequence[int],
) -> tuple[int, ...]:
    """Assign each cluster a distinct id from ``ids``, maximizing the rows that keep their ``old_id_col`` value."""
    id_to_index = {label: i for i, label in enumerate(ids)}
    overlap = np.zeros((cluster_count, len(ids)), np.int64)
    known_ids_df = df.filter(sql.column(old_id_col).isin(list(ids)))
    for cluster, label, count in (
        known_ids_df.groupBy(sql.quoted(cluster_col), sql.quoted(old_id_col))
        .count()
        .collect()
    ):
        overlap[cluster, id_to_index[label]] = count
    return tuple(ids[i] for i in max_weight_matching(overlap))


def max_weight_matching(weights: np.ndarray) -> list[int]:
    """Assign each row of ``weights`` a distinct column, maximizing total weight with the Hungarian algorithm."""
    row_count, column_count = weights.shape
    if row_count > column_count:
        raise ValueError("there are more clusters than ids")
    costs = weights.max(initial=0) - weights
    matched_rows = np.full(column_count, -1)
    potentials = np.zeros(column_count, costs.dtype)
    for row in range(row_count):
        # Run Dijkstra over the reduced costs to find the shortest augmenting path to an unmatched column.
        distances = costs[row] + potentials
        predecessors = np.full(column_count, -1)
        unvisited = np.ones(column_count, bool)
        while True:
            column = np.flatnonzero(unvisited)[distances[unvisited].argmin()]
            if matched_rows[column] < 0:
                break
            unvisited[column] = False
            edge_costs = costs[matched_rows[column]] + potentials
            new_distances = distances[column] + edge_costs - edge_costs[column]
            is_shorter = unvisited & (new_distances < distances)
            distances[is_shorter], predecessors[is_shorter] = (
                new_distances[is_shorter],
                column,
            )
        potentials[~unvisited] += distances[column] - distances[~unvisited]
        while predecessors[column] >= 0:
            matched_rows[column] = matched_rows[predecessors[column]]
            column = predecessors[column]
        matched_rows[column] = row
    return np.argsort(matched_rows)[column_count - row_count :].tolist()
