"""Serialize arrays and plain containers of arrays, using a sparse encoding for mostly zero matrices."""

import io
import pickle
from typing import Any

import numpy as np

_MIN_SPARSE_CELLS = 4096
_MAX_SPARSE_DENSITY = 1 / 3


class _SparsePickler(pickle.Pickler):
    def persistent_id(self, value: Any) -> tuple | None:
        if (
            type(value) is not np.ndarray
            or value.dtype != float
            or value.size < _MIN_SPARSE_CELLS
        ):
            return None
        is_nonzero = value != 0
        if np.count_nonzero(is_nonzero) > _MAX_SPARSE_DENSITY * value.size:
            return None
        indices = np.flatnonzero(is_nonzero)
        return (
            value.shape,
            indices.astype(np.min_scalar_type(value.size)),
            value.take(indices),
        )


class _SparseUnpickler(pickle.Unpickler):
    def persistent_load(self, pid: tuple) -> np.ndarray:
        shape, indices, values = pid
        array = np.zeros(shape)
        array.ravel()[indices.astype(np.intp)] = values
        return array


def pack(value: Any) -> bytes:
    """Serialize a value to bytes that :func:`unpack` restores without loss of precision."""
    _SparsePickler(buffer := io.BytesIO(), pickle.HIGHEST_PROTOCOL).dump(value)
    return buffer.getvalue()


def unpack(packed: bytes) -> Any:
    """Deserialize bytes produced by :func:`pack`."""
    return _SparseUnpickler(io.BytesIO(packed)).load()
