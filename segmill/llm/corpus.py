"""Corpus preparation and DataFrame utilities shared by several operators."""

from collections.abc import Iterator, Sequence
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    max_by,
    spark_partition_id,
    struct,
    translate,
)
from pyspark.sql.types import LongType, StructField, StructType

from segmill.functions import sql
from segmill.llm.arrays import lengths_to_offsets
from segmill.llm.tasks import set_default_arrow_batch_size
from segmill.runtime import collect_bounded, create_local_df
from segmill.sources.scratch import Store

MAX_BROADCAST_IDS = 3_000_000

_MAX_PARTITIONS = 2**21


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content_col`` for each key.

    Keys are counted first, so the content is shuffled only if there are duplicates.
    """
    df = df.filter(col(key).isNotNull())
    if (df.groupBy(key).count().agg(F.max("count")).first()[0] or 1) == 1:
        return df
    max_row = max_by(struct(*map(sql.column, df.columns)), struct(content_col))
    return df.groupBy(key).agg(max_row.alias("chosen")).select("chosen.*")


def prepare_documents(df: DataFrame) -> DataFrame:
    """Return one ``doc_id`` and one non-null ``text`` per document, following the rules in :mod:`segmill.llm`."""
    set_default_arrow_batch_size(df.sparkSession)
    return deduplicate_by_key(
        df.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id",
            "ifnull(CAST(text AS STRING), '') AS text",
        )
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def filter_ids(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Keep rows whose ``doc_id`` is (``semi``) or is not (``anti``) in the materialized table ``lookup_df``.

    The ids are counted first, and broadcast if there are at most ``MAX_BROADCAST_IDS``, to avoid shuffling the text.
    """
    ids = lookup_df.select(
        col("doc_id").alias(id_col := sql.make_unique_name("listed_id", df.columns))
    )
    return df.join(
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids,
        col("doc_id") == col(id_col),
        how,
    )


def filter_groups(
    df: DataFrame, key: str, having: str, agg_exprs: Sequence[str], store: Store
) -> DataFrame:
    """Keep rows whose ``key`` group satisfies the SQL condition ``having``, adding the group's ``agg_exprs``.

    The aggregates are materialized first so that adaptive query execution can split a skewed key
    across tasks, which it cannot do when the join shares a stage with the final aggregation.
    """
    groups_df = df.groupBy(key).agg(expr(having).alias("wanted"), *map(expr, agg_exprs))
    return df.join(store(groups_df.filter("wanted").drop("wanted")), key)


def add_running_total(
    df: DataFrame,
    order_by: Sequence[str | Column],
    value_col: str,
    output_col: str,
    store: Store,
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows, using a distributed sort and prefix sum."""

    def add_prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            totals = total + lengths_to_offsets(batch[value_col].to_numpy())
            total = totals[-1]
            yield batch.append_column(output_col, pa.array(totals[:-1]))

    partition_col = sql.make_unique_name("part", [*df.columns, output_col])
    summed_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .mapInArrow(
            add_prefix_sums,
            StructType([*df.schema, StructField(output_col, LongType())]),
        )
    )
    return add_partition_offsets(
        store(summed_df.withColumn(partition_col, spark_partition_id())),
        partition_col,
        value_col,
        output_col,
    )


def add_partition_offsets(
    df: DataFrame, partition_col: str, value_col: str, total_col: str
) -> DataFrame:
    """Convert the per-partition running total in ``total_col`` to a global one, ordered by ``partition_col``."""
    sizes = sorted(
        collect_bounded(
            df.groupBy(partition_col).agg(F.sum(value_col)),
            _MAX_PARTITIONS,
            "partitions",
        )
    )
    offset_col = sql.make_unique_name("earlier", df.columns)
    offsets = zip(
        (partition_id for partition_id, _ in sizes),
        accumulate((size for _, size in sizes), initial=0),
    )
    return (
        df.join(
            broadcast(
                create_local_df(
                    df.sparkSession,
                    offsets,
                    f"{partition_col} int, {offset_col} bigint",
                )
            ),
            partition_col,
        )
        .withColumn(total_col, col(total_col) + col(offset_col))
        .drop(partition_col, offset_col)
    )
