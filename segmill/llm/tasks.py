"""Helpers for processing Arrow batches in Spark tasks and caching models on Python workers."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from segmill.llm.arrays import lengths_to_offsets, run_starts

BLOCK_BYTES = 2**19

# Per-row overhead added to the text length, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already configures a size.

    With the 64 MB default, each worker and its JVM-side writer retain several times that much memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def iter_text_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``block_bytes`` bytes to bound per-task memory. Individual texts are never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*run_starts(starts // block_bytes).tolist(), len(texts)]
        )
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into blocks by applying :func:`iter_text_slices` to its ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], block_bytes)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by ``key``."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        if last_key_start := int(np.searchsorted(keys, keys[-1])):
            yield combined[:last_key_start]
        pending = [combined[last_key_start:]]
    yield from pending


def cache_per_worker(
    spark: SparkSession, factory: Callable, *args: Any
) -> Callable[[], Any]:
    """Broadcast ``args`` and return a getter that tasks call to obtain the cached result of ``factory(*args)``.

    Python workers retain broadcast values between tasks, so each worker builds the object only once.
    """
    broadcast = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps((factory, args))}
    )

    def get_or_create() -> Any:
        cache = broadcast.value
        if "object" not in cache:
            func, func_args = pickle.loads(cache["recipe"])
            cache["object"] = func(*func_args)
        return cache["object"]

    return get_or_create
