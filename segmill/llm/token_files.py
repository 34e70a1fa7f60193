"""Store token ids in ORC files that support stripe-parallel scans and point lookups.

Each row is one document: its ``doc_id``, token ``ids``, token count ``n_tokens``, ``shard`` and
``start`` offset within that shard's token stream. Each shard is a single file holding a sorted range
of document ids. ORC run-length encodes these integer columns, stores min/max ``doc_id`` statistics
per file, stripe and row group, and stores a Bloom filter per row group.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from segmill.llm.corpus import add_partition_offsets, prepare_documents
from segmill.llm.tasks import iter_text_blocks
from segmill.llm.tokens import TOKEN_BLOCK_BYTES, broadcast_encoder

_TOKEN_FILE_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids array<int>"


@dataclass(frozen=True)
class StripeLayout:
    """ORC layout settings. Stripes are read in parallel; lookups can skip row groups of ``indexed_rows`` rows."""

    stripe_bytes: int = 16 * 2**20
    indexed_rows: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | float]:
        """Return the ORC writer options for this layout."""
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": 1,
            "orc.create.index": "true",
            "orc.row.index.stride": self.indexed_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_files(
    df: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: StripeLayout = StripeLayout(),
) -> None:
    """Tokenize a corpus and write it to the new directory ``path``, one shard per shuffle partition.

    Null or empty text encodes to just ``end_id``, and documents are never split across rows. Rows
    with a null id are dropped, duplicate ids are written once, and extra columns are discarded.
    An empty corpus produces files with no rows. Documents are sorted before tokenization so that
    sampling the range partition boundaries does not run the tokenizer.
    """
    get_encoder = broadcast_encoder(df.sparkSession, tokenizer_file, end_id)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for block in iter_text_blocks(batches, TOKEN_BLOCK_BYTES):
            ids = get_encoder().encode(block["text"])
            starts = token_offset + ids.offsets[:-1]
            token_offset += len(ids.values)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "start": starts,
                    "n_tokens": ids.lengths,
                    "ids": ids.to_lists(),
                }
            )

    sorted_df = (
        prepare_documents(df)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    tokens_df = sorted_df.mapInArrow(encode_shard, _TOKEN_FILE_SCHEMA).withColumn(
        "shard", spark_partition_id()
    )
    tokens_df.write.options(**layout.options()).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per ``doc_id`` with its corpus-wide token offset ``start``, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to ORC, which skips data using statistics and Bloom filters.
    """
    return add_partition_offsets(
        spark.read.schema(f"{_TOKEN_FILE_SCHEMA}, shard int").orc(path),
        "shard",
        "n_tokens",
        "start",
    )
