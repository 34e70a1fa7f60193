"""What the models share when they score rows.

A small model becomes a SQL expression and runs in generated code. A large one would give more code
than the JVM compiles well, so it scores whole Arrow batches with matrix products instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from segmill.functions import sql
from segmill.functions.vectors import dense_values

# The most products that a model may put into generated code, for one cluster and for all.
TERMS_PER_CLUSTER = 64
TERMS_PER_MODEL = 1024


def should_use_codegen(cluster_count: int, terms_each: int) -> bool:
    """Whether a model of this size is scored by a SQL expression."""
    return (
        terms_each <= TERMS_PER_CLUSTER
        and cluster_count * terms_each <= TERMS_PER_MODEL
    )


def with_expressions(
    rows: DataFrame, expressions: Sequence[str], avoid: str
) -> tuple[DataFrame, list[str]]:
    """Add each expression as a working column, so that it is evaluated once, and return the names too."""
    names = sql.make_unique_names(
        (f"slot_{at}" for at in range(len(expressions))), [*rows.columns, avoid]
    )
    return (
        rows.selectExpr(
            "*", *(f"{value} AS {name}" for value, name in zip(expressions, names))
        ),
        names,
    )


def with_slot_columns(
    rows: DataFrame, vector: str, width: int, avoid: str
) -> tuple[DataFrame, list[str]]:
    """Add one non-null working column per slot of a vector column, and return the names too."""
    values = sql.make_unique_name("slot_values", [*rows.columns, avoid])
    slots = [f"coalesce(get({values}, {slot}), 0D)" for slot in range(width)]
    unpacked, names = with_expressions(
        rows.withColumn(values, dense_values(vector)), slots, avoid
    )
    return unpacked.drop(values), names


def cluster_label(scores: str, best: str, ids: Sequence[int] | None) -> str:
    """SQL for the first cluster whose entry in ``scores`` equals ``best``: its bigint id, or else its int number."""
    position = f"CAST(array_position({sql.quoted(scores)}, {best}) AS INT) - 1"
    return as_non_nullable(
        position
        if ids is None
        else f"get({sql.array(f'{label}L' for label in ids)}, {position})"
    )


def as_non_nullable(number: str) -> str:
    """Mark a score as non-null, or else a later join would score every row once more just to test for null."""
    return f"coalesce({number}, 0)"
