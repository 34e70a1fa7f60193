"""Connected components by hooking and shortcutting (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from segmill.sources.scratch import Store


def find_connected_components(pairs_df: DataFrame, store: Store) -> DataFrame:
    """Map each non-root ``node`` in an edge list to its ``root``, the smallest id in its component.

    A node's parent is its smallest neighbour. Each iteration redirects parent edges to the grandparent,
    and all other edges to the parents of both endpoints, until each component is a star. The joins use
    a materialized table so that adaptive query execution can split a skewed node's edges across tasks.
    """
    edges_df = _orient_edges(pairs_df, *pairs_df.columns)
    while True:
        parents_df = store(edges_df.groupBy("node").agg(F.min("root").alias("parent")))
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("root", "beyond"), "root", "left"
        )
        updated_df = store(
            joined_df.selectExpr(
                "IF(root = parent, node, parent) AS one",
                "ifnull(beyond, root) AS other",
                "root <> parent OR beyond IS NOT NULL AS changed",
            )
        )
        if not updated_df.filter("changed").count():
            return parents_df.toDF("node", "root")
        edges_df = _orient_edges(updated_df, "one", "other")


def _orient_edges(df: DataFrame, *id_cols: str) -> DataFrame:
    return df.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    ).filter("node <> root")
