"""Find connected components of near-duplicate documents with an inverted-index join on MinHash signatures.

1. Deduplicate documents with identical shingle sets.
2. Index the rest by every (coordinate, value) key, and compute the length of each posting list.
3. Apply prefix filtering: with keys ordered by posting list length, two documents with enough collisions
   must collide within their prefixes. Most documents have no shared key there and are pruned.
4. Sort the remaining documents so that likely matches are adjacent, and split them into tiles of bounded
   size. Each task links the documents of one tile, verifying every edge against the full shingle sets.
5. Where a posting list still spans several components and tiles, compare those parts in further tasks.

A very large cluster of near duplicates is therefore spread over many tasks and costs one edge per document.
No posting list is truncated, and only documents that are not yet connected are compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    least,
    mode,
    sort_array,
    struct,
)
from xxhash import xxh3_128_digest

from segmill.llm.arrays import Ragged, lengths_to_offsets
from segmill.llm.components import find_connected_components
from segmill.llm.corpus import (
    prepare_documents,
    filter_ids,
    filter_groups,
    deduplicate_by_key,
    add_running_total,
)
from segmill.llm.minhash import MinHashSettings, link_documents
from segmill.llm.tasks import iter_text_blocks
from segmill.sources.scratch import Store, materialize, working_tables

TILE_SHINGLES = 2**18

# Fraction of each tile that is also compared with the previous tile, to connect clusters across tile boundaries.
_TILE_OVERLAP = 1 / 8


def find_near_duplicate_components(
    df: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` (distinct count) and ``component_id`` (its component's smallest id).

    A text shorter than a shingle counts as one shingle. A null text, or one without words, has no
    shingles and matches nothing. Rows with a null id are dropped, ids are deduplicated, other
    columns are ignored, and an empty corpus returns no rows.
    """
    docs = prepare_documents(df)
    with working_tables(df.sparkSession, "near-duplicates") as store:
        signatures = store(_compute_signatures(docs, settings))
        exact_edges = store(_exact_duplicate_edges(signatures, store))
        sizes = signatures.select("doc_id", "n_shingles")
        prefixes = _compute_prefixes(
            filter_ids(signatures, exact_edges, "anti"), settings, store
        ).join(sizes, "doc_id")
        weighted = prefixes.withColumn(
            "weight", col("n_shingles") + 2 * settings.coordinates
        )
        tiled = _assign_tiles(weighted, ["opener", "doc_id"], tile_shingles, store)
        texts = store(filter_ids(docs, tiled, "semi"))

        local_edges = store(
            _find_edges(_assign_neighbour_cells(tiled), texts, settings)
        )
        components = find_connected_components(exact_edges.union(local_edges), store)
        labelled = _update_labels(sizes.withColumn("label", col("doc_id")), components)

        unresolved = store(
            _filter_unresolved(
                _update_labels(tiled.withColumn("label", col("doc_id")), components),
                store,
            )
        )
        if unresolved.count():
            retiled = _assign_tiles(
                unresolved, ["opener", "label", "doc_id"], tile_shingles, store
            )
            cross_tile_edges = store(
                _find_edges(_assign_tile_pair_cells(retiled), texts, settings)
            )
            labelled = _update_labels(
                labelled, find_connected_components(cross_tile_edges, store)
            )
        return materialize(
            labelled.selectExpr("doc_id", "n_shingles", "label AS component_id"),
            "classes",
        )


def drop_near_duplicates(
    df: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one full row, the one with the smallest id, per component of :func:`find_near_duplicate_components`."""
    duplicates = find_near_duplicate_components(df, settings).filter(
        "doc_id <> component_id"
    )
    return filter_ids(deduplicate_by_key(df), duplicates, "anti")


def _compute_signatures(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            sets = settings.shingle_sets(block["text"])
            digests = [
                xxh3_128_digest(sets.at(i)) if size else None
                for i, size in enumerate(sets.lengths)
            ]
            offsets = settings.coordinates * lengths_to_offsets(sets.lengths > 0)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": sets.lengths,
                    "digest": pa.array(digests, pa.binary()),
                    "signature": Ragged(
                        settings.signatures(sets).ravel(), offsets
                    ).to_lists(),
                }
            )

    return docs.mapInArrow(
        hash_batches,
        "doc_id bigint, n_shingles bigint, digest binary, signature array<bigint>",
    )


def _exact_duplicate_edges(signatures: DataFrame, store: Store) -> DataFrame:
    duplicates = filter_groups(
        signatures, "digest", "count(*) > 1", ["min(doc_id) AS original"], store
    )
    return duplicates.filter("doc_id <> original").select("doc_id", "original")


def _compute_prefixes(
    signatures: DataFrame, settings: MinHashSettings, store: Store
) -> DataFrame:
    """Return each candidate ``doc_id`` with its shared ``prefix`` keys and the smallest id in their posting lists."""
    postings = signatures.select("doc_id", explode("signature").alias("key"))
    return (
        filter_groups(
            postings,
            "key",
            "count(*) > 1",
            ["count(*) AS members", "min(doc_id) AS opener"],
            store,
        )
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("members", "key", "opener"))).alias("shared")
        )
        .filter(F.size("shared") >= settings.least_collisions)
        .withColumn(
            "shared",
            F.slice("shared", 1, F.size("shared") - settings.least_collisions + 1),
        )
        .selectExpr(
            "doc_id", "shared.key AS prefix", "array_min(shared.opener) AS opener"
        )
    )


def _assign_tiles(
    df: DataFrame, order_by: list[str], tile_size: int, store: Store
) -> DataFrame:
    """Add ``tile``, with about ``tile_size`` total ``weight`` per tile, and a ``leading`` flag for the overlap rows."""
    with_offsets = add_running_total(df, order_by, "weight", "place", store)
    leading_expr = f"place % {tile_size} < {_TILE_OVERLAP * tile_size} AS leading"
    return with_offsets.selectExpr(
        *df.columns, f"place DIV {tile_size} AS tile", leading_expr
    )


def _assign_neighbour_cells(tiled: DataFrame) -> DataFrame:
    cells = "explode(IF(leading AND tile > 0, array(tile - 1, tile), array(tile)))"
    return tiled.selectExpr(
        "doc_id", "prefix", "doc_id AS label", f"{cells} AS low"
    ).withColumn("high", col("low"))


def _filter_unresolved(labelled: DataFrame, store: Store) -> DataFrame:
    """Keep documents in posting lists that span several components and tiles, limiting prefixes to those keys."""
    postings = labelled.select(
        "doc_id", "label", "weight", "tile", explode("prefix").alias("key")
    )
    is_unresolved = "min(label) < max(label) AND min(tile) < max(tile)"
    return (
        filter_groups(postings, "key", is_unresolved, ["min(doc_id) AS opener"], store)
        .groupBy("doc_id", "label", "weight")
        .agg(collect_list("key").alias("prefix"), F.min("opener").alias("opener"))
    )


def _assign_tile_pair_cells(tiled: DataFrame) -> DataFrame:
    """For each pair of tiles, select their documents that share a posting list with a document of another component.

    Posting lists are split into one segment per tile. Of any two segments that need comparing, at least one
    has a document outside the list's most common component. Only such segments form the left side of the
    self-join, so the many tiles of one very large component are never compared with each other.
    """
    segments = (
        tiled.select("doc_id", "label", "tile", explode("prefix").alias("key"))
        .groupBy("key", "tile")
        .agg(
            collect_list("doc_id").alias("ids"),
            expr("IF(min(label) = max(label), min(label), NULL) AS sole"),
        )
        .withColumn(
            "usual", mode("sole", deterministic=True).over(Window.partitionBy("key"))
        )
    )
    tile_pairs = (
        segments.filter("(sole = usual) IS NOT TRUE")
        .alias("one")
        .join(segments.alias("other"), "key")
        .filter("(one.sole = other.sole) IS NOT TRUE")
        .groupBy(
            least("one.tile", "other.tile").alias("low"),
            greatest("one.tile", "other.tile").alias("high"),
        )
        .agg(
            array_distinct(flatten(collect_list(concat("one.ids", "other.ids")))).alias(
                "ids"
            )
        )
    )
    assignments = tile_pairs.select("low", "high", explode("ids").alias("doc_id"))
    return assignments.join(tiled.select("doc_id", "prefix", "label"), "doc_id")


def _find_edges(
    cells: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return edges between labels that should be merged, at most one per label in each cell."""

    def link_cell(cell: pa.Table) -> pa.Table:
        cell_texts = cell["text"].combine_chunks()
        prefixes = Ragged.of_lists(cell["prefix"].combine_chunks())
        old_labels = cell["label"].to_numpy()
        new_labels = link_documents(cell_texts, prefixes, old_labels, settings)
        src, dst = np.unique(
            np.stack([old_labels, new_labels])[:, old_labels != new_labels], axis=1
        )
        return pa.table({"label": src, "lower": dst})

    return (
        cells.join(texts, "doc_id")
        .groupBy("low", "high")
        .applyInArrow(link_cell, "label bigint, lower bigint")
    )


def _update_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("label", "root"), "label", "left")
    return joined.withColumn("label", coalesce("root", "label")).drop("root")
