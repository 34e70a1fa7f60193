"""Exact substring deduplication: remove every passage that occurs more than once in a corpus (Lee et al., 2022).

Builds a sparse, bucketed suffix array over the corpus. Texts are split into stretches (see
:mod:`segmill.llm.stretches`), and initially only their positions and hashes are shuffled. Identical
stretches are full repeats and are reduced to one representative. When distinct stretches share a
bucket, their bytes are fetched and deep-shallow sorted to find the windows they have in common.
Buckets too large for one task are split using progressively longer keys, up to the full window.

Word-level repeats are found the same way, after encoding each word as its 64-bit hash.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    length,
    octet_length,
    sort_array,
    struct,
    when,
)

from segmill.functions import sql
from segmill.llm.arrays import Ragged
from segmill.llm.corpus import prepare_documents, filter_groups, deduplicate_by_key
from segmill.llm.stretches import SPANS_SCHEMA, STRETCHES_SCHEMA, Windows
from segmill.llm.tasks import iter_text_blocks, rebatch_by_key
from segmill.llm.words import PRESERVE_CASE, Words
from segmill.sources.scratch import materialize, working_tables

BUCKET_STRETCHES = 2**14

# Texts longer than this are processed in overlapping chunks to bound per-task memory.
_CHUNK_BYTES = 2**16

_WORD_BYTES = 8

_TextTransform = Callable[[pa.Array], pa.Array]


def cut_repeats(
    df: DataFrame, least_bytes: int = 400, max_bucket_size: int = BUCKET_STRETCHES
) -> DataFrame:
    """Return each ``doc_id`` with its UTF-8 length ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes.

    A byte is removed if it is part of a substring of length ``least_bytes`` that also occurs at another position,
    in the same or another document. All occurrences are removed. Null and empty texts have zero bytes. Rows with
    a null id are dropped, ids are deduplicated before matching, and other columns are ignored.
    """
    deduplicated = _with_repeats(
        prepare_documents(df), Windows(least_bytes), max_bucket_size
    ).select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        _remove_spans_column(whole_characters=False).alias("cut"),
    )
    return deduplicated.select("doc_id", "n_bytes", "cut.*")


def remove_repeats(df: DataFrame, least_bytes: int = 400) -> DataFrame:
    """Remove the spans found by :func:`cut_repeats` from ``text``, returning one row per document with all columns.

    A multi-byte character partly covered by a span is removed entirely. Documents that become empty
    are dropped; documents whose text was already null or empty are kept with an empty string.
    """
    docs_with_spans = _with_repeats(
        prepare_documents(df), Windows(least_bytes), BUCKET_STRETCHES
    )
    remaining_text = when(col("starts").isNull(), array("text")).otherwise(
        array_remove(
            array(_remove_spans_column(whole_characters=True)["kept"].cast("string")),
            "",
        )
    )
    texts = docs_with_spans.select("doc_id", explode(remaining_text).alias("text"))
    return (
        deduplicate_by_key(df)
        .drop("text")
        .join(texts, "doc_id")
        .select(*map(sql.column, df.columns))
    )


def find_repeated_words(
    df: DataFrame, least_words: int = 51, max_bucket_size: int = BUCKET_STRETCHES
) -> DataFrame:
    """Return each maximal span of repeated words as ``doc_id`` and zero-based ``start`` and ``end`` word offsets.

    A word is repeated if it is part of a sequence of ``least_words`` words (at least two) that also occurs at another
    position, in the same or another document. Matching is case-sensitive, ignores differences in the ASCII whitespace
    between words, and has no minimum byte length. Input rows are handled as in :func:`cut_repeats`.
    """

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "text": _hash_words(block["text"])}
            )

    docs = prepare_documents(df)
    windows = Windows(_WORD_BYTES * least_words)
    chunks = _chunk_documents(
        docs.mapInArrow(hash_words, "doc_id bigint, text binary"), windows
    )
    spans = _find_repeated_spans(
        chunks, docs.repartition("doc_id"), windows, max_bucket_size, _hash_words
    )
    # A span may extend into the hash of a non-matching word, so count only complete hashes.
    word_spans = spans.selectExpr(
        "doc_id",
        f"(span.start + {_WORD_BYTES - 1}) DIV {_WORD_BYTES} AS start",
        f"span.end DIV {_WORD_BYTES} AS end",
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    max_end = F.max("end").over(doc_window.rowsBetween(Window.unboundedPreceding, -1))
    runs = word_spans.withColumn("gap", col("start") > max_end).withColumn(
        "run", count_if("gap").over(doc_window)
    )
    return (
        runs.groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _hash_words(texts: pa.Array) -> pa.Array:
    return Words.of(texts, PRESERVE_CASE).hashed().to_binary()


def _with_repeats(docs: DataFrame, windows: Windows, max_bucket_size: int) -> DataFrame:
    """Add the ``starts`` (ascending) and ``ends`` of each document's repeats, or nulls if none. Repeats may overlap."""
    # Reuse one shuffle for both fetching the candidate stretches and removing the spans.
    docs_by_id = docs.repartition("doc_id")
    spans = _find_repeated_spans(
        _chunk_documents(docs, windows), docs_by_id, windows, max_bucket_size
    )
    grouped = spans.groupBy("doc_id").agg(
        sort_array(collect_list("span")).alias("spans")
    )
    return docs_by_id.join(
        grouped.selectExpr("doc_id", "spans.start AS starts", "spans.end AS ends"),
        "doc_id",
        "left",
    )


def _find_repeated_spans(
    chunks: DataFrame,
    docs_by_id: DataFrame,
    windows: Windows,
    max_bucket_size: int,
    encode: _TextTransform | None = None,
) -> DataFrame:
    """Return the ``doc_id`` and ``span`` of each repeat in ``chunks``.

    If the chunks were built from encoded text, ``encode`` must apply the same encoding.
    """
    levels = []
    for width in (windows.band**2, windows.band, 1):
        collisions = _find_colliding_stretches(chunks, windows, width)
        levels.append(collisions)
        oversized = collisions.filter(col("rivals") > max_bucket_size)
        if not oversized.count():
            break
        chunks = _with_stretch_bytes(oversized, docs_by_id, encode)
    collisions = reduce(lambda acc, df: acc.union(df), levels)

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(windows.repeated_spans, rebatch_by_key(batches, "bucket"))

    candidates = _with_stretch_bytes(
        collisions.filter(col("rivals").between(2, max_bucket_size)), docs_by_id, encode
    )
    overlaps = (
        candidates.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(sort_buckets, SPANS_SCHEMA)
    )
    spans = overlaps.union(
        collisions.filter("copied").select("doc_id", "start", "size")
    )
    # Spans that start less than a window apart overlap; merging them first bounds the span list per document.
    return spans.groupBy("doc_id", expr(f"start DIV {windows.size}")).agg(
        expr("struct(min(start) AS start, max(start + size) AS end) AS span")
    )


def _chunk_documents(docs: DataFrame, windows: Windows) -> DataFrame:
    """Split texts into overlapping binary chunks so that each window falls in exactly one chunk."""
    return (
        docs.selectExpr("doc_id", "CAST(text AS BINARY) AS text")
        .filter(length("text") >= windows.size)
        .selectExpr(
            "*",
            f"explode(sequence(0, length(text) - {windows.size}, {_CHUNK_BYTES})) AS start",
        )
        .selectExpr(
            "doc_id",
            "start",
            f"substring(text, start + 1, {_CHUNK_BYTES + windows.size - 1}) AS text",
        )
    )


def _find_colliding_stretches(
    chunks: DataFrame, windows: Windows, width: int
) -> DataFrame:
    """Return a materialised table of the stretches that share a bucket with another stretch.

    ``copied`` flags stretches that have an exact duplicate. ``rivals`` is the number of distinct
    stretches in the bucket, and is set only on the first occurrence of each.
    """

    def extract_stretches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            windows.stretches(block, width)
            for block in iter_text_blocks(batches, _CHUNK_BYTES)
        )

    with working_tables(chunks.sparkSession, "stretches") as store:
        stretches = store(chunks.mapInArrow(extract_stretches, STRETCHES_SCHEMA))
        collisions = store(
            filter_groups(stretches, "bucket", "count(*) > 1", [], store)
        )
        pos = struct("doc_id", "start")
        variants = collisions.groupBy("bucket", "digest").agg(
            count("*").alias("twins"), F.min(pos).alias("first")
        )
        variants = filter_groups(
            store(variants), "bucket", "true", ["count(*) AS variants"], store
        )
        flagged = collisions.join(variants, ["bucket", "digest"]).select(
            *("doc_id", "start", "size", "anchor", "bucket"),
            (col("twins") > 1).alias("copied"),
            when(pos == col("first"), col("variants")).alias("rivals"),
        )
        return materialize(flagged, "shared-stretches")


def _with_stretch_bytes(
    stretches: DataFrame, docs: DataFrame, encode: _TextTransform | None
) -> DataFrame:
    """Add each stretch's bytes as ``text``, grouping by ``doc_id`` first so each document is transferred only once."""

    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            texts = Ragged.of_bytes(encode(block["text"]) if encode else block["text"])
            ranges = pa.RecordBatch.from_struct_array(block["wanted"].flatten())
            row_indices = np.repeat(
                np.arange(block.num_rows), block["wanted"].value_lengths()
            )
            data, starts = (
                texts.values.tobytes(),
                texts.offsets[row_indices] + ranges["start"].to_numpy(),
            )
            parts = [
                data[start : start + size]
                for start, size in zip(starts.tolist(), ranges["size"].tolist())
            ]
            ranges_with_ids = ranges.append_column(
                "doc_id", block["doc_id"].take(row_indices)
            )
            yield ranges_with_ids.append_column("text", pa.array(parts, pa.binary()))

    grouped = stretches.groupBy("doc_id").agg(
        expr("collect_list(struct(start, size, anchor, bucket)) AS wanted")
    )
    schema = (
        "start int, size int, anchor int, bucket bigint, doc_id bigint, text binary"
    )
    return docs.join(grouped, "doc_id").mapInArrow(extract_bytes, schema)


def _remove_spans_column(whole_characters: bool) -> Column:
    """Return a struct of the ``spans`` merged from ``starts`` and ``ends``, and the ``kept`` bytes of ``text``."""

    @arrow_udf("struct<spans: array<struct<start: int, end: int>>, kept: binary>")
    def cut_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        remaining = texts.cast(pa.binary()).to_numpy(False)
        spans = [[] for _ in remaining]
        for i in np.flatnonzero(starts.is_valid()).tolist():
            spans[i], remaining[i] = _remove_spans(
                remaining[i], starts[i].as_py(), ends[i].as_py(), whole_characters
            )
        span_array = pa.array(
            spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        )
        return pa.StructArray.from_arrays(
            [span_array, pa.array(remaining, pa.binary())], ["spans", "kept"]
        )

    return cut_spans("text", "starts", "ends")


def _remove_spans(
    text: bytes, starts: list[int], ends: list[int], whole_characters: bool
) -> tuple[list[tuple], bytes]:
    spans, parts, cursor = [], [], 0
    for start, end in zip(starts, ends):
        if spans and start <= cursor:
            start = spans.pop()[0]
        else:
            parts.append(text[cursor:start])
        cursor = max(cursor, end)
        spans.append((start, cursor))
    parts.append(text[cursor:])
    return spans, b"".join(
        part.decode(errors="ignore").encode() if whole_characters else part
        for part in parts
    )
