"""Key-value lookup joins for large tables whose join keys may be heavily skewed."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    spark_partition_id,
    struct,
    when,
)

from segmill.functions import sql

BROADCAST_BYTES = 64 * 2**20

# Per-row overhead of a broadcast hash table, excluding the key and value.
_ENTRY_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class Lookup:
    """A lookup table of known size with one value per key.

    ``pairs`` has two columns, key and value, and ``entries`` rows of at most ``entry_bytes`` each.
    ``key_counts`` holds the row count per key, and is read only if ``pairs`` is
    too large to broadcast.
    """

    pairs: DataFrame
    entries: int
    entry_bytes: int
    key_counts: DataFrame

    def attach(self, df: DataFrame, key: Column, output: str) -> DataFrame:
        """Add the lookup value for ``key`` as ``output`` using a null-safe left join. Unmatched rows get null.

        If the table exceeds the broadcast limit, only the hot keys are broadcast. Their rows are salted
        by input partition so they do not skew the shuffle join that handles the remaining keys.
        """
        lookup_key_col, hot_value_col, salt_col, join_key_col = sql.make_unique_names(
            ["known_key", "frequent_value", "salt", "no_salt"], [*df.columns, output]
        )
        lookup_df = self.pairs.toDF(lookup_key_col, output)
        join_condition = key.eqNullSafe(col(lookup_key_col))
        capacity = max(1, BROADCAST_BYTES // (self.entry_bytes + _ENTRY_OVERHEAD_BYTES))
        if self.entries <= capacity:
            return df.join(broadcast(lookup_df), join_condition, "left").drop(
                lookup_key_col
            )
        hot_lookup_df = self._frequent_pairs(capacity).toDF(
            lookup_key_col, hot_value_col
        )
        return (
            df.withColumn(salt_col, spark_partition_id())
            .join(broadcast(hot_lookup_df), join_condition, "left")
            .drop(lookup_key_col)
            .withColumn(
                salt_col,
                when(col(hot_value_col).isNotNull(), col(salt_col)).otherwise(-1),
            )
            .join(
                lookup_df.select(
                    struct(lookup_key_col, lit(-1)).alias(join_key_col),
                    sql.column(output),
                ).hint("merge"),
                struct(key.alias(lookup_key_col), col(salt_col).alias("col2"))
                == col(join_key_col),
                "left",
            )
            .withColumn(output, coalesce(hot_value_col, sql.column(output)))
            .drop(hot_value_col, salt_col, join_key_col)
        )

    def _frequent_pairs(self, capacity: int) -> DataFrame:
        """Return the pairs whose keys occur in over 1 / ``capacity`` of the rows; fewer than ``capacity`` qualify."""
        counts_df = self.key_counts.toDF("frequent_key", "row_count")
        ((total_rows,),) = counts_df.agg(F.sum("row_count")).collect()
        hot_keys_df = counts_df.filter(col("row_count") > (total_rows or 0) // capacity)
        return self.pairs.toDF("key", "value").join(
            broadcast(hot_keys_df), expr("key <=> frequent_key"), "semi"
        )
