"""DuckDB SQL equivalents of the queries in :mod:`segmill.queries.uploads`."""

from segmill.queries.uploads import ACCOUNT_FIELDS, PASSENGER_FIELDS

# The regex a field must match to be parsed as each type.
_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "boolean": "(?i)true|false",
    "string": "(?s).*",
}

PARSED_LINES_CTE = r"""
WITH lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',((?:[^,"]|"(?:[^"\\]|\\.?)*"?)*)', 1),
        lambda raw: nullif(if(raw LIKE '"%', regexp_replace(
            regexp_extract(raw, '^"((?:[^"\\]|\\.?)*)', 1), '\\(["\\])', '\1', 'g'), raw), '')
    ) AS fields
    FROM csv_lines
), records AS (
    FROM lines WHERE line_no <> 1 AND regexp_matches(line_text, '\S')
), headers AS (
    SELECT dataset, arg_min(fields, file_id) AS names FROM lines WHERE line_no = 1 GROUP BY dataset
), named_fields AS (
    SELECT dataset, unnest(range(len(names)))::INT AS field_no, unnest(names) AS column_name FROM headers
), cells AS (
    FROM (SELECT dataset, file_id, unnest(range(len(fields)))::INT AS field_no, unnest(fields) AS cell FROM records)
    JOIN named_fields USING (dataset, field_no) WHERE cell IS NOT NULL
)"""


def _try_cast_sql(expr: str, dtype: str) -> str:
    dtype = dtype.removesuffix("_ntz")
    return f"TRY_CAST(if(regexp_full_match({expr}, '{_TYPE_PATTERNS[dtype]}'), {expr}, NULL) AS {dtype})"


def _type_inference_cases(*dtypes: str) -> str:
    return " ".join(
        f"WHEN bool_and({_try_cast_sql('cell', dtype)} IS NOT NULL) THEN '{dtype}'"
        for dtype in dtypes
    )


def typed_records(dataset: str, schema_ddl: str) -> str:
    """Build a query for a dataset's records, mapping fields by position to a ``"name type, ..."`` schema."""
    indexed_fields = enumerate(map(str.split, schema_ddl.split(", ")), 1)
    columns = ", ".join(
        f"{_try_cast_sql(f'fields[{i}]', dtype)} AS {name}"
        for i, (name, dtype) in indexed_fields
    )
    return (
        f"{PARSED_LINES_CTE} SELECT {columns} FROM records WHERE dataset = '{dataset}'"
    )


_MAX_DIGITS_SQL = "max(length(regexp_replace(cell, '^[+-]?0*', '')))"
_INFERRED_TYPE_SQL = f"""CASE {_type_inference_cases("int", "bigint")}
    WHEN bool_and(regexp_full_match(cell, '{_TYPE_PATTERNS["int"]}')) AND {_MAX_DIGITS_SQL} <= 38
        THEN 'decimal(' || {_MAX_DIGITS_SQL} || ',0)'
    {_type_inference_cases("double", "date", "boolean")}
    WHEN bool_and(coalesce({_try_cast_sql("cell", "timestamp")}, {_try_cast_sql("cell", "date")}) IS NOT NULL) THEN 'timestamp'
    ELSE 'string' END"""

INGEST_CSV_TO_PARQUET = typed_records("passengers", PASSENGER_FIELDS)

_ACCOUNT_FIELD_EXPRS = {
    name: _try_cast_sql(f"fields[{i}]", dtype)
    for i, (name, dtype) in enumerate(map(str.split, ACCOUNT_FIELDS.split(", ")), 1)
}
INGEST_DECLARED_SCHEMA = f"""{PARSED_LINES_CTE}
SELECT {", ".join(f"{expr} AS {name}" for name, expr in _ACCOUNT_FIELD_EXPRS.items())},
       (list_count(fields[:{len(_ACCOUNT_FIELD_EXPRS)}])
        - list_count([{", ".join(f"{name}::VARCHAR" for name in _ACCOUNT_FIELD_EXPRS)}]))::INT AS bad_fields
FROM records WHERE dataset = 'accounts'"""

INGEST_ALL_DATASETS = f"""{PARSED_LINES_CTE}
SELECT dataset, file_count, len(names)::INT AS column_count,
       (SELECT count(*) FROM records WHERE records.dataset = headers.dataset) AS record_count,
       (SELECT count(*) FROM records WHERE records.dataset = headers.dataset) * len(names)
       - (SELECT count(*) FROM cells WHERE cells.dataset = headers.dataset) AS null_count
FROM headers JOIN (SELECT dataset, count(DISTINCT file_id) AS file_count FROM csv_lines GROUP BY ALL) USING (dataset)"""

INFER_CSV_SCHEMA = f"""{PARSED_LINES_CTE}
SELECT dataset, field_no, column_name, coalesce(data_type, 'string') AS data_type
FROM named_fields
LEFT JOIN (SELECT dataset, field_no, {_INFERRED_TYPE_SQL} AS data_type FROM cells GROUP BY 1, 2)
USING (dataset, field_no)"""

CSV_TYPE_DRIFT = f"""{PARSED_LINES_CTE}
FROM (SELECT dataset, file_id, field_no, column_name, {_INFERRED_TYPE_SQL} AS file_type FROM cells GROUP BY 1, 2, 3, 4)
JOIN (SELECT dataset, field_no, {_INFERRED_TYPE_SQL} AS dataset_type FROM cells GROUP BY 1, 2) USING (dataset, field_no)
WHERE file_type <> dataset_type"""

NUMBERS_READ_AS_TEXT = rf"""{PARSED_LINES_CTE}
, counts AS (
    SELECT dataset, field_no, column_name, cell, count(*) AS n,
           regexp_full_match(cell, 'NaN|[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') AS is_number
    FROM cells GROUP BY 1, 2, 3, 4
)
SELECT dataset, field_no, column_name,
       (sum(n) FILTER (is_number))::BIGINT AS number_count, (sum(n) FILTER (NOT is_number))::BIGINT AS other_count,
       first(cell ORDER BY n DESC, encode(cell)) FILTER (NOT is_number) AS top_marker,
       max(n) FILTER (NOT is_number) AS top_marker_count
FROM counts GROUP BY 1, 2, 3 HAVING number_count > 0 AND other_count > 0"""

QUARANTINE_RAGGED_LINES = f"""{PARSED_LINES_CTE}
SELECT file_id, line_no, dataset, expected_fields, len(fields)::INT AS found_fields, line_text
FROM records JOIN (SELECT file_id, len(fields)::INT AS expected_fields FROM lines WHERE line_no = 1) USING (file_id)
WHERE found_fields <> expected_fields"""
