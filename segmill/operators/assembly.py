"""Assemble one-hot encoded and scaled numeric features into an MLlib vector."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from segmill.functions import sql
from segmill.functions.vectors import apply_in_slices, to_sparse_vectors
from segmill.operators.moments import as_doubles, imputed
from segmill.operators.vocabulary import Vocabulary

# Maximum width of a dense vector built in generated code, with one expression per slot.
DENSE_SLOTS = 48


@dataclass(frozen=True)
class Scale:
    """Scaling for one numeric column: impute missing values with ``fill_mean``, then divide by ``deviation``."""

    column: str
    fill_mean: float
    deviation: float

    def of(self, value: float) -> float:
        """Scale a single non-missing value."""
        return value / self.deviation if self.deviation else 0.0

    @property
    def expression(self) -> str:
        """SQL for the scaled value. It is not mean-centred, which preserves sparsity; a constant column yields 0."""
        if not self.deviation:
            return "0D"
        return f"coalesce({imputed(self.column, self.fill_mean)} / {sql.double(self.deviation)}, 0D)"


def assemble(
    df: DataFrame,
    vocabulary: Vocabulary,
    index_cols: Sequence[str],
    scales: Sequence[Scale],
) -> Column:
    """Build a feature vector of one-hot encoded ``index_cols`` followed by the scaled numeric columns.

    The vector is dense up to ``DENSE_SLOTS`` slots and sparse otherwise.
    """
    if vocabulary.width + len(scales) > DENSE_SLOTS:
        return _assemble_sparse(df, vocabulary, index_cols, scales)
    one_hot_exprs = [
        f"IF({sql.quoted(index_col)} <=> {level}, 1D, 0D)"
        for index_col, block in zip(index_cols, vocabulary.blocks, strict=True)
        for level in range(block.slots)
    ]
    return array_to_vector(
        expr(
            sql.computed_array(
                [*one_hot_exprs, *(scale.expression for scale in scales)]
            )
        )
    )


def _assemble_sparse(
    df: DataFrame,
    vocabulary: Vocabulary,
    index_cols: Sequence[str],
    scales: Sequence[Scale],
) -> Column:
    """Build sparse feature vectors. Per-row cost scales with the number of columns, not their cardinality.

    Spark SQL has no sparse vector constructor, and MLlib's encoder stores a name for every slot
    in the schema, so the vectors are built per Arrow batch.
    """
    width = vocabulary.width + len(scales)
    numeric_slots = np.arange(vocabulary.width, width, dtype=np.int32)
    means = np.array([scale.fill_mean for scale in scales])
    divisors = np.array([scale.deviation or np.inf for scale in scales])
    numeric_cols = [scale.column for scale in scales]
    dtypes = dict(df.dtypes)
    values_per_row = len(index_cols) + len(numeric_cols)

    def build_vectors(hot_slots: pa.Array, numeric_values: pa.Array) -> pa.Array:
        num_rows = len(numeric_values)
        hot_indices = hot_slots.flatten().fill_null(-1).to_numpy().reshape(num_rows, -1)
        raw_values = (
            numeric_values.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(num_rows, -1)
        )
        slots = np.hstack(
            [hot_indices, np.broadcast_to(numeric_slots, raw_values.shape)]
        )
        values = np.hstack(
            [
                hot_indices >= 0,
                np.where(np.isnan(raw_values), means, raw_values) / divisors,
            ]
        )
        is_nonzero = values != 0
        return to_sparse_vectors(
            is_nonzero.sum(axis=1), slots[is_nonzero], values[is_nonzero], width
        )

    @arrow_udf(VectorUDT())
    def sparse_features(hot_slots: pa.Array, numeric_values: pa.Array) -> pa.Array:
        return apply_in_slices(build_vectors, values_per_row, hot_slots, numeric_values)

    # Send all-int columns to the worker without casting; they take half the bytes of doubles.
    all_ints = {dtypes[name] for name in numeric_cols} == {"int"}
    return sparse_features(
        expr(f"CAST({sql.array(vocabulary.hot_slots(index_cols))} AS ARRAY<INT>)"),
        expr(
            sql.array(map(sql.quoted, numeric_cols))
            if all_ints
            else as_doubles(df, numeric_cols)
        ),
    )
