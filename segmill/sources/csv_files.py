"""Read and write folders of CSV files with a header line, double quotes and backslash escapes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    col,
    expr,
    from_csv,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    row_number,
    size,
    struct,
    to_csv,
)
from pyspark.sql.types import StringType, StructField, StructType

from segmill.functions import csv_fields, sql
from segmill.runtime import create_local_df
from segmill.sources.files import COMMIT_MARKER, Folder

# Control characters and space. The writer's built-in trimming is disabled because it also trims column names.
_TRIM_CHARS = "".join(map(chr, range(0x21)))
_EXPORT_OPTIONS = {
    "header": True,
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def read_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read CSV files, taking column names from the header and inferring types from all records.

    Blank lines are skipped, empty or missing fields become null and extra fields are dropped.
    ``options`` are passed to Spark's CSV reader.
    """
    return (
        spark.read.options(header=True, inferSchema=True).options(**options).csv(path)
    )


def read_csv_with_schema(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    misfits: str | None = None,
    streaming: bool = False,
    **options: str,
) -> DataFrame:
    """Read CSV files, mapping fields to ``schema`` by position.

    A field that cannot be parsed as its type becomes null without affecting the rest of the record. If
    ``misfits`` is given, a column with that name counts the parse failures in each record.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    reader = spark.readStream if streaming else spark.read
    raw_df = (
        reader.schema(string_schema).options(header=True).options(**options).csv(path)
    )
    parsed_values = {
        field.name: csv_fields.parse_field(sql.column(field.name), field.dataType)
        for field in schema
    }
    columns = [value.alias(name) for name, value in parsed_values.items()]
    if misfits:
        parse_failures = array(
            *(
                sql.column(name).isNotNull() & value.isNull()
                for name, value in parsed_values.items()
            )
        )
        columns.append(size(array_remove(parse_failures, False)).alias(misfits))
    return raw_df.select(*columns)


def overwrite_csv(
    rows: DataFrame, path: str, *, single_file: bool = False, **options: str
) -> None:
    """Overwrite the folder with CSV files that have headers. Strings are trimmed and nulls become empty fields.

    Each task writes its own file. With ``single_file``, rows are still formatted in parallel and the file
    system concatenates the part files. If it does not support concatenation, one task writes the formatted lines.
    """
    string_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    trimmed_df = sql.replace_columns(
        rows,
        {
            name: f"btrim({sql.quoted(name)}, {sql.string(_TRIM_CHARS)})"
            for name in string_columns
        },
    )
    options = _EXPORT_OPTIONS | options
    if not single_file:
        trimmed_df.write.mode("overwrite").options(**options).csv(path)
        return
    folder = Folder(rows.sparkSession, path)
    write_single_file = (
        _write_and_concat_parts if folder.can_concatenate() else _write_csv_as_text
    )
    write_single_file(trimmed_df, folder, options | _NO_SUCCESS_MARKER_OPTIONS)
    folder.create_empty(COMMIT_MARKER)


def has_line_break(rows: DataFrame) -> Column:
    """Return an aggregate expression that is true if any string value contains a line break."""
    string_columns = [
        sql.quoted(field.name)
        for field in rows.schema
        if isinstance(field.dataType, StringType)
    ]
    return bool_or(
        expr(
            " OR ".join(
                ["false", *(f"contains({name}, chr(10))" for name in string_columns)]
            )
        )
    )


def read_exported_csv(
    spark: SparkSession, path: str, schema: StructType, *, line_breaks: bool = True
) -> DataFrame:
    """Read CSV files written by :func:`overwrite_csv`.

    Disable ``line_breaks`` if no string contains one, so Spark can split a large file across tasks.
    Otherwise each task reads a whole file; if there is only one file, its lines are shuffled instead.
    """
    df = (
        spark.read.schema(schema)
        .options(header=True, multiLine=line_breaks, lineSep="\n")
        .csv(path)
    )
    if not line_breaks or len(df.inputFiles()) > 1:
        return df
    return (
        _read_single_file_records(spark, path)
        .select(from_csv("record", schema.toDDL()).alias("row"))
        .select("row.*")
    )


def _read_single_file_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` after the header. A line with an odd quote count starts or ends a multiline record."""
    quote_count = regexp_count(regexp_replace("value", r"(?s)\\.", ""), lit('"'))
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
        (quote_count % 2).alias("odd"),
    )
    preceding_total = F.sum("total").over(Window.orderBy("split")) - col("total")
    split_offsets = (
        lines.groupBy("split")
        .agg(F.sum("odd").alias("total"))
        .select("split", preceding_total.alias("earlier"))
    )
    split_window = Window.partitionBy("split").orderBy("place")
    annotated_lines = lines.join(split_offsets, "split").select(
        "*",
        (col("earlier") + F.sum("odd").over(split_window)).alias("so_far"),
        ((col("split") == 0) & (row_number().over(split_window) == 1)).alias(
            "is_header"
        ),
    )
    is_single_line = expr("odd = 0 AND so_far % 2 = 0")
    multiline_records = (
        annotated_lines.filter(~is_single_line)
        .groupBy(expr("(so_far + 1) DIV 2"))
        .agg(
            expr("listagg(line, chr(10)) WITHIN GROUP (ORDER BY split, place)").alias(
                "record"
            ),
            bool_or("is_header").alias("is_header"),
        )
    )
    records = multiline_records.select("record", "is_header").union(
        annotated_lines.filter(is_single_line).select("line", "is_header")
    )
    return records.filter("NOT is_header AND record <> ''")


def _write_and_concat_parts(rows: DataFrame, folder: Folder, options: dict) -> None:
    header_ddl = ", ".join(f"{sql.quoted(name)} string" for name in rows.columns)
    create_local_df(rows.sparkSession, [], header_ddl).write.mode("overwrite").options(
        **options
    ).csv(folder.path)
    (header_file,) = folder.data_files()
    with folder.temporary("_parts") as parts_path:
        rows.write.mode("append").options(**options | {"header": False}).csv(parts_path)
        Folder(rows.sparkSession, parts_path).append_files_to(f"../{header_file}")


def _write_csv_as_text(rows: DataFrame, folder: Folder, options: dict) -> None:
    def to_csv_lines(df: DataFrame, is_record: bool) -> DataFrame:
        line = to_csv(
            struct("*"), {name: str(value) for name, value in options.items()}
        )
        return df.select(line.alias("line"), lit(is_record).alias("is_record"))

    header_df = to_csv_lines(
        rows.sparkSession.range(1).select(*map(lit, rows.columns)), is_record=False
    )
    sorted_df = (
        header_df.union(to_csv_lines(rows, is_record=True))
        .repartition(1)
        .sortWithinPartitions("is_record")
    )
    sorted_df.select("line").write.mode("overwrite").options(
        maxRecordsPerFile=0, **options
    ).text(folder.path)
    (file_name,) = folder.data_files()
    folder.rename(file_name, file_name.replace(".txt", ".csv"))
