"""Queries that run the corpus operators on a directory of tables with production settings."""

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, expr, lit

from segmill.llm.arrays import Ragged
from segmill.llm.corpus import prepare_documents
from segmill.llm.decontamination import MatchSettings, find_benchmark_items
from segmill.llm.lattice import SubwordModel
from segmill.llm.license_notices import LICENSE_NAMES, LICENSE_NOTICES
from segmill.llm.licenses import scan_licenses
from segmill.llm.near_duplicates import find_near_duplicate_components
from segmill.llm.packing import split_into_pieces, pack_pieces
from segmill.llm.pivot_index import PivotIndex
from segmill.llm.quality import QualityClassifier
from segmill.llm.repeats import cut_repeats, find_repeated_words
from segmill.llm.token_files import read_token_files, write_token_files
from segmill.llm.url_filter import Rule, UrlClassifier, classify_urls
from segmill.llm.word_counts import WordCounts
from segmill.runtime import ensure_min_partitions
from segmill.sources.files import join
from segmill.sources.scratch import materialize, create_scratch_folder
from segmill.sources.tables import load_table

TOKENIZER = "word_bpe_49k.json"
SUBWORD_VOCABULARY = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
MIN_QUALITY = 0.7
CONTAMINATION_SETTINGS = MatchSettings(passage_words=13)
URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def lattice_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under the subword lattice and an add-one smoothed word model.

    Both models are trained on six sevenths of the documents.
    """
    docs = _load_documents(spark, sf_dir)
    held_out = _is_held_out(folds=7)
    counts = WordCounts.of(docs.filter(~held_out))
    model = SubwordModel.from_sentencepiece(
        _vocabulary_path(SUBWORD_VOCABULARY)
    ).adapted(counts)
    baseline_scores = counts.score(docs).withColumnRenamed(
        "log10_probability", "base_score"
    )
    return baseline_scores.join(model.score(docs), "doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(counts.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        col("log10_probability").alias("score"),
    )


def highest_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding, excluding self-matches.

    Components are first quantised to integers in units of 1/64.
    """
    quantize_expr = (
        "transform(embedding, x -> rint(64D * x) - IF(rint(64D * x) > 64D * x, 1, 0))"
    )
    vectors = load_table(spark, sf_dir, "embeddings").selectExpr(
        "vec_id", f"{quantize_expr} AS vector"
    )
    top_k = PivotIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)
    return top_k.withColumn("score", col("score").try_cast("bigint"))


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token ids to ORC files, read them back, and return each document's offset, token count and checksum."""

    def add_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = Ragged.of_lists(batch["ids"])
            checksums = [
                zlib.crc32(ids.at(i).astype("<u4")) for i in range(batch.num_rows)
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    path = join(create_scratch_folder(spark, "tokens"), "shards")
    write_token_files(
        load_table(spark, sf_dir, "documents"),
        path,
        _vocabulary_path(TOKENIZER),
        end_id=1,
    )
    stored_tokens = read_token_files(spark, path)
    return stored_tokens.mapInArrow(
        add_checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the :func:`packing_layout` of all documents."""
    return packing_layout(_load_documents(spark, sf_dir))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece with the checksum of its token ids and its position in a 2,048-token sequence."""
    return pack_pieces(_build_pieces(docs).drop("ids"), SEQUENCE_TOKENS)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Return the :func:`packing_layout` with each piece's ``ids``.

    The token ids are materialised once and joined back afterwards to keep them out of the ranking step.
    """
    pieces = materialize(_build_pieces(docs), "token-pieces")
    layout = pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)
    return layout.hint("shuffle_hash").join(
        pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"]
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and maximum similarity.

    A document is contaminated if it contains a benchmark item or a 13-word passage from one.
    """
    docs = _load_documents(spark, sf_dir)
    matches = find_benchmark_items(
        docs, load_table(spark, sf_dir, "benchmark"), CONTAMINATION_SETTINGS
    )
    match_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    docs_with_stats = (
        prepare_documents(docs).join(match_stats, "doc_id", "left").fillna(0)
    )
    return docs_with_stats.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "similarity"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and whether it is the representative to keep."""
    return find_near_duplicate_components(_load_documents(spark, sf_dir)).selectExpr(
        "*", "doc_id = component_id AS kept"
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's detected licences and where it mentions the MIT, Apache or General Public License."""

    def labels_expr(matches_col: str) -> str:
        return f"array_join(array_sort(array_distinct({matches_col}.label)), ',')"

    scanned = scan_licenses(
        _load_documents(spark, sf_dir), LICENSE_NAMES + LICENSE_NOTICES
    )
    name_matches_expr = (
        f"filter(matches, found -> found.template < {len(LICENSE_NAMES)}) AS names"
    )
    return scanned.selectExpr("*", name_matches_expr).selectExpr(
        "doc_id",
        "n_words",
        "BIGINT(size(names)) AS n_base",
        "BIGINT(array_min(names.first_word)) AS first_word",
        "BIGINT(array_max(names.first_word)) AS last_word",
        f"{labels_expr('names')} AS base_labels",
        f"{labels_expr('matches')} AS labels",
        "ifnull(array_max(matches.score), 0D) AS score",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics on repeats of at least 400 bytes, with a digest of the remaining text.

    ``n_repeated_words`` counts words in repeats of over 50 words, even those below the byte threshold for removal.
    """
    docs = _load_documents(spark, sf_dir)
    removal_stats = cut_repeats(docs, least_bytes=400).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "BIGINT(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
    passages = find_repeated_words(docs, least_words=51)
    repeated_word_counts = passages.groupBy("doc_id").agg(
        expr("sum(end - start) AS n_repeated_words")
    )
    return removal_stats.join(repeated_word_counts, "doc_id", "left").fillna(
        0, "n_repeated_words"
    )


def classify_pages(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a classifier trained on labelled URLs."""
    classified = classify_urls(
        pages.select("page_id", "url"), URL_RULES, UrlClassifier.fit(labelled_urls)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets ``MIN_QUALITY``."""
    docs = _load_documents(spark, sf_dir)
    scored = train_quality_classifier(docs, sf_dir).score(docs)
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out(folds=4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_quality_classifier(docs: DataFrame, sf_dir: str) -> QualityClassifier:
    """Train a classifier on the labels in ``sf_dir``, holding out the labels of a quarter of the documents."""
    return QualityClassifier.fit(
        docs,
        load_table(docs.sparkSession, sf_dir, "labels").filter(~_is_held_out(folds=4)),
    )


def _load_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_min_partitions(load_table(spark, sf_dir, "documents"))


def _build_pieces(docs: DataFrame) -> DataFrame:
    pieces = split_into_pieces(
        docs, _vocabulary_path(TOKENIZER), end_id=0, capacity=SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _is_held_out(folds: int) -> Column:
    return expr(f"crc32(CAST(doc_id AS STRING)) % {folds} = 2")


def _vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
