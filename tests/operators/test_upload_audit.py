"""Tests for auditing uploaded CSV lines. The malformed CSV text is synthetic test data."""

from segmill.operators import upload_audit
from segmill.sources import uploads
from segmill.sources.csv_files import read_csv
from tests.support import make_lines_table

COLUMNS_BY_TYPE = [
    ("int", ["1", "-2147483648", "+000000000007"]),
    ("bigint", ["1", "2147483648", "-9223372036854775808"]),
    ("decimal(19,0)", ["9223372036854775808", "1", ""]),
    ("decimal(21,0)", ["1" * 21, "5", "3000000000"]),
    ("double", ["1", "NaN", "1" * 21]),
    ("double", ["1" * 39, "", ""]),
    ("double", ["1e5", "-.5", '"2.5"']),
    ("date", ["2024-02-29", "", "1999-01-01"]),
    ("timestamp", ["2024-02-29 23:59:59", "", ""]),
    ("timestamp", ["2024-01-01", "2024-01-01 12:00:00", ""]),
    ("boolean", ["TRUE", "false", ""]),
    ("string", ["1", "NA", "2"]),
    ("string", ["2023-02-30", "", ""]),
    ("string", ["true", "1", ""]),
    ("string", ["", '""', ""]),
    ("string", ['"1,5"', r'"say \"1\""', ""]),
]


def test_infers_narrowest_types_consistent_with_ingest(spark):
    header = ",".join(f"c{i}" for i in range(len(COLUMNS_BY_TYPE)))
    records = map(",".join, zip(*(values for _, values in COLUMNS_BY_TYPE)))
    lines_df = make_lines_table(spark, {("d", 1): [header, *records]})
    expected = [dtype for dtype, _ in COLUMNS_BY_TYPE]
    assert [
        row.data_type
        for row in sorted(upload_audit.infer_column_types(lines_df).collect())
    ] == expected
    assert [
        dtype
        for _, dtype in read_csv(spark, uploads.write_csv_folder(lines_df, "d")).dtypes
    ] == expected


def test_type_drift_is_reported_per_file_with_column_names_from_first_file(spark):
    lines_df = make_lines_table(
        spark,
        {
            ("d", 5): ["x,y", "1.5,NA,surplus"],
            ("d", 2): ['"a,1",b ', "1,2", "", "3"],
            ("d", 9): ["x,y", ",", "  "],
        },
    )
    assert sorted(upload_audit.find_type_drift(lines_df).collect()) == [
        ("d", 2, 0, "a,1", "int", "double"),
        ("d", 2, 1, "b ", "int", "string"),
    ]


def test_reports_most_frequent_non_numeric_value_with_ties_broken_by_byte_order(spark):
    values = ["1", "NaN", "-2.5e3", "na", "NA", "na", "NA", " 4", ".5", '""']
    lines_df = make_lines_table(
        spark, {("d", 1): ["mixed,number,text", *(f"{value},1,x" for value in values)]}
    )
    assert upload_audit.find_mixed_numeric_columns(lines_df).collect() == [
        ("d", 0, "mixed", 3, 6, "NA", 2)
    ]


def test_ragged_lines_are_detected_against_own_file_header(spark):
    long_field = '"' + r"a,\"" * 5000 + '"'
    valid = [
        "1,2",
        ",",
        '"a,b",c',
        r'"a\",b",c',
        r'"a\\",c',
        "",
        " \t",
        f"{long_field},1",
        '1,"open, to the end',
    ]
    ragged = ["1", "1,2,", "1,2,", '"open,2']
    lines_df = make_lines_table(
        spark,
        {
            ("d", 1): ["a,b", *ragged, *valid],
            ("d", 2): ["a", "1"],
            ("d", 3): ["a,b", "1"],
        },
    )
    ragged_df = upload_audit.find_ragged_lines(
        lines_df.filter("file_id != 3 OR line_no != 1")
    )
    assert sorted(ragged_df.collect()) == [
        (1, line_no, "d", 2, count, text)
        for line_no, count, text in zip(range(2, 6), [1, 3, 3, 1], ragged)
    ]
    assert upload_audit.infer_column_types(lines_df).count() == 2
