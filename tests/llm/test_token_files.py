"""Test that token IDs round-trip through ORC files and that reads support predicate pushdown."""

import zlib
from itertools import accumulate

import numpy as np
from pyarrow import orc

from segmill.llm import queries
from segmill.llm.token_files import StripeLayout, read_token_files, write_token_files
from tests.llm.support import (
    make_corpus,
    load_document_texts,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import get_physical_plan


def build_expected_token_stream(encode, texts):
    encoded = [[*encode(text), 1] for text in texts.values()]
    return list(
        zip(texts, accumulate(map(len, encoded), initial=0), map(len, encoded), encoded)
    )


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, tokenizer_file, ids_of, many_partitions
):
    docs_df, texts = make_edge_case_corpus(
        spark, [generate_text(seed, seed) for seed in range(60)]
    )
    write_token_files(docs_df, str(tmp_path / "ids"), tokenizer_file, end_id=1)
    assert sorted(
        read_token_files(spark, str(tmp_path / "ids")).collect()
    ) == build_expected_token_stream(ids_of, texts)
    files = sorted((tmp_path / "ids").glob("*.orc"))
    assert len(files) > 1
    assert [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ] == list(texts)


def test_empty_corpus_writes_files_with_no_rows(spark, tmp_path, tokenizer_file):
    write_token_files(
        make_corpus(spark, []), str(tmp_path / "ids"), tokenizer_file, end_id=1
    )
    assert read_token_files(spark, str(tmp_path / "ids")).collect() == []


def test_stripes_use_rle_and_prune_with_row_indexes_and_bloom_filters(
    spark, tmp_path, tokenizer_file
):
    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(str(file)).filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    docs_df = make_corpus(
        spark,
        [(2 * seed, generate_text(seed, 20)) for seed in range(4000)],
        partitions=1,
    )
    write_token_files(
        docs_df,
        str(tmp_path / "ids"),
        tokenizer_file,
        1,
        StripeLayout(2**16, 1000, 1e-6),
    )
    (file,) = (tmp_path / "ids").glob("*.orc")
    apache = spark._jvm.org.apache
    reader = apache.orc.OrcFile.createReader(
        apache.hadoop.fs.Path(str(file)),
        apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration()),
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert len(reader.getStripes()) > 1
    assert all(
        marker in footer for marker in ("DIRECT_V2", "ROW_INDEX", "BLOOM_FILTER")
    )
    assert 0 < count_scanned_rows(3000) <= 1000
    assert count_scanned_rows(3001) == 0
    assert "EqualTo(doc_id,3000)" in get_physical_plan(
        read_token_files(spark, str(file.parent)).filter("doc_id = 3000")
    )


def test_query_reads_back_every_document(spark, tables, ids_of):
    expected = [
        (*metadata, zlib.crc32(np.array(ids, "<u4")))
        for *metadata, ids in build_expected_token_stream(
            ids_of, load_document_texts(tables)
        )
    ]
    assert sorted(queries.stored_token_ids(spark, tables).collect()) == expected
