"""Helpers for MLlib vector columns, both in the JVM and as Arrow batches in Python workers."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    posexplode,
    struct,
    unwrap_udt,
    when,
)

from segmill.functions import sql

# Values of the ``type`` field in MLlib's VectorUDT struct.
_SPARSE, _DENSE = 0, 1

_SLICE_CELLS = 2**19


def dense_values(vector_col: str) -> Column:
    """Return a vector column as a dense array. Dense vectors are read without conversion."""
    vector_struct = unwrap_udt(sql.column(vector_col))
    return when(vector_struct["type"] == _DENSE, vector_struct["values"]).otherwise(
        vector_to_array(sql.column(vector_col))
    )


def explode_slots(df: DataFrame, vector_col: str, *keep: str) -> DataFrame:
    """Explode each vector into one row per slot, with the ``keep`` columns, ``slot`` and ``value``."""
    return df.select(
        *map(sql.quoted, keep),
        posexplode(dense_values(vector_col)).alias("slot", "value")
    )


def explode_nonzero_slots(df: DataFrame, vector_col: str, *keep: str) -> DataFrame:
    """Like :func:`explode_slots`, but skip zeros. The cost is independent of a sparse vector's width."""
    vector_struct = unwrap_udt(sql.column(vector_col))
    indices = coalesce(vector_struct["indices"], array())
    entries = arrays_zip(vector_struct["values"].alias("value"), indices.alias("slot"))
    passthrough_cols = [sql.quoted(name) for name in keep]
    return (
        df.select(*passthrough_cols, posexplode(entries).alias("position", "entry"))
        .selectExpr(
            *passthrough_cols,
            "coalesce(entry.slot, position) AS slot",
            "entry.value AS value"
        )
        .filter("value != 0")
    )


def to_arrow_input(vector_col: str) -> Column:
    """Convert a vector column to the struct expected by :func:`to_coo_entries` and :func:`to_matrix`.

    A dense vector's null indices become an empty array, because Spark's Arrow writer takes quadratic
    time on consecutive null lists.
    """
    vector_struct = unwrap_udt(sql.column(vector_col))
    indices = coalesce(vector_struct["indices"], array())
    return struct(
        vector_struct["type"].alias("type"),
        indices.alias("indices"),
        vector_struct["values"].alias("values"),
    )


def to_coo_entries(
    vectors: "pa.StructArray",
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stored entries of a batch of dense or sparse vectors in COO format: rows, slots and values."""
    values = vectors.field("values")
    lengths = values.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    slots = vectors.field("indices").flatten().to_numpy()
    if len(slots) < len(rows):
        sparse_slots = slots
        slots = np.arange(len(rows)) - (np.cumsum(lengths) - lengths)[rows]
        slots[(vectors.field("type").to_numpy() == _SPARSE)[rows]] = sparse_slots
    return rows, slots, values.flatten().to_numpy()


def to_matrix(vectors: "pa.StructArray", width: int) -> np.ndarray:
    """Convert a batch of vectors to a dense matrix with one row per vector."""
    if (vectors.field("type").to_numpy() == _DENSE).all():
        return vectors.field("values").flatten().to_numpy().reshape(len(vectors), width)
    rows, slots, values = to_coo_entries(vectors)
    matrix = np.zeros((len(vectors), width))
    matrix[rows, slots] = values
    return matrix


def apply_in_slices(
    func: Callable[..., pa.Array], cells_per_row: int, *columns: pa.Array
) -> pa.Array:
    """Apply ``func`` to row slices of ``columns``, keeping intermediate arrays small regardless of row width."""
    slice_size = max(1, _SLICE_CELLS // max(cells_per_row, 1))
    starts = range(0, max(len(columns[0]), 1), slice_size)
    return pa.concat_arrays(
        [
            func(*(column.slice(start, slice_size) for column in columns))
            for start in starts
        ]
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(num_rows + 1) * width, pa.int32()), matrix.ravel()
    )


def to_dense_vectors(matrix: np.ndarray) -> pa.StructArray:
    """Convert the rows of a matrix to a batch of dense vectors."""
    sizes = pa.nulls(len(matrix), pa.int32())
    slots = pa.nulls(len(matrix), pa.list_(pa.int32()))
    return _build_vector_batch(_DENSE, sizes, slots, to_list_array(matrix))


def to_sparse_vectors(
    lengths: np.ndarray, slots: np.ndarray, values: np.ndarray, width: int
) -> pa.StructArray:
    """Build a batch of sparse vectors. Each takes the next ``lengths[i]`` entries, whose slots must be ascending."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return _build_vector_batch(
        _SPARSE,
        pa.array(np.full(len(lengths), width, np.int32)),
        pa.ListArray.from_arrays(offsets, pa.array(slots, pa.int32())),
        pa.ListArray.from_arrays(offsets, values),
    )


def _build_vector_batch(
    vector_type: int, sizes: pa.Array, slots: pa.Array, values: pa.Array
) -> pa.StructArray:
    vector_types = pa.array(np.full(len(values), vector_type, np.int8))
    return pa.StructArray.from_arrays(
        [vector_types, sizes, slots, values], ["type", "size", "indices", "values"]
    )
