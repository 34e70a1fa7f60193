"""Convert raw documents to packed training sequences in five stages, writing Parquet between stages.

Every stage takes the session, an input DataFrame and the directory containing the ``labels`` and
``benchmark`` tables. All but the last preserve their input columns. Every stage treats null text as
empty, reads text without truncation, drops rows with a null id, deduplicates by id, passes other
columns through unchanged, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from segmill.llm import queries
from segmill.llm.decontamination import drop_contaminated
from segmill.llm.near_duplicates import drop_near_duplicates
from segmill.llm.repeats import remove_repeats
from segmill.runtime import ensure_min_partitions
from segmill.sources.scratch import materialize, working_tables
from segmill.sources.tables import load_table

# About fifty short words, so every repeated prose passage longer than fifty words is detected.
MIN_REPEAT_BYTES = 250


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If none is labelled bad, all are kept."""
    docs = ensure_min_partitions(docs)
    return queries.train_quality_classifier(docs, sf_dir).accepted(
        docs, queries.MIN_QUALITY
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Documents without words are never duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages, drop documents this empties, and recompute ``n_chars``."""
    deduped_df = remove_repeats(docs, MIN_REPEAT_BYTES)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in deduped_df.columns
        else deduped_df
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or a passage from one. An empty benchmark drops nothing."""
    return drop_contaminated(
        docs, load_table(spark, sf_dir, "benchmark"), queries.CONTAMINATION_SETTINGS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, with its token ``ids``, to a training sequence.

    An empty document yields only its end token. ``assemble_sequences`` turns the result into one row per sequence.
    """
    return queries.packed_pieces(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = load_table(spark, sf_dir, "documents")
    with working_tables(spark, "stages") as checkpoint:
        for _, stage in STAGES:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(docs, "packed")
