"""Feature encoding in DuckDB SQL, as common table expressions shared by the other ``_sql`` modules."""

from collections.abc import Sequence

# Per table: ID column, string features in schema order, and numeric features in slot order.
CONTACT_STRING_COLUMNS = ("job", "marital", "education", "channel", "note")
CONTACT_NUMERIC_COLUMNS = (
    "balance",
    "yearly_spend",
    "age",
    "duration_s",
    "earlier_contacts",
)
COLUMNS = {
    "campaign_contacts": (
        "contact_id",
        CONTACT_STRING_COLUMNS,
        CONTACT_NUMERIC_COLUMNS,
    ),
    "voyage_passengers": (
        "passenger_id",
        ("full_name", "sex", "ticket", "cabin", "embarked"),
        ("age", "fare", "pclass", "sib_sp", "parch"),
    ),
    "flower_samples": (
        "sample_id",
        (),
        ("sepal_length", "sepal_width", "petal_length", "petal_width"),
    ),
    "digit_images": ("image_id", (), tuple(f"pixel{i}" for i in range(784))),
    "member_profiles": (
        "member_id",
        ("tier", "postcode", "referral_code", "country", "category"),
        ("scaled", "fee_rate", "legacy_score", "synced_epoch", "points"),
    ),
    "documents": ("doc_id", ("text", "lang", "source"), ()),
    "part": ("p_partkey", ("p_name", "p_brand", "p_type"), ("p_retailprice", "p_size")),
    "orders": ("o_orderkey", ("o_orderstatus", "o_orderpriority"), ("o_totalprice",)),
    "lineitem": (
        "l_orderkey",
        ("l_returnflag", "l_linestatus"),
        ("l_quantity", "l_extendedprice", "l_discount", "l_tax", "l_linenumber"),
    ),
}
PERSONA_STRING_COLUMNS = CONTACT_STRING_COLUMNS[:-1]


def filled(column: str) -> str:
    """Return SQL that replaces null or empty strings with ``unknown``."""
    return f"coalesce(nullif({column}, ''), 'unknown')"


def present(column: str) -> str:
    """Return SQL that casts a column to double and converts NaN to null."""
    return f"if(isnan({column}::DOUBLE), NULL, {column}::DOUBLE)"


def csv_round_trip(expr: str) -> str:
    """Return SQL that mimics a CSV round trip by trimming a string and converting empty values to null."""
    return (
        rf"nullif(regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')"
    )


def unpivot_string_columns(columns: Sequence[str]) -> str:
    """Return a SELECT list that unpivots string columns into ``place``, ``column_name`` and ``level_text``."""
    return f"{_unnest_column_names(columns)}, unnest([{', '.join(map(filled, columns))}]::VARCHAR[]) AS level_text"


def unpivot_numeric_columns(columns: Sequence[str]) -> str:
    """Return a SELECT list that unpivots numeric columns into ``place``, ``column_name`` and ``x``."""
    return f"{_unnest_column_names(columns)}, unnest([{', '.join(map(present, columns))}]::DOUBLE[]) AS x"


def coding(
    table: str,
    *,
    strings: Sequence[str] | None = None,
    numbers: Sequence[str] | None = None,
    fitted: str | None = None,
    coded: str | None = None,
    gate: str = "level_count * 100 < 15 * total",
) -> str:
    """Return a WITH clause that fits an encoding on ``fitted`` and applies it to ``coded``; both default to ``table``.

    It defines ``gate``, ``vocabulary``, ``statistics``, ``scales`` and ``layout`` for the fit, and
    ``string_cells`` and ``slots`` for the encoded rows.
    """
    row_id, default_string_cols, default_numeric_cols = COLUMNS[table]
    strings = default_string_cols if strings is None else strings
    numbers = default_numeric_cols if numbers is None else numbers
    return f"""
WITH counts AS (
    SELECT place, column_name, level_text, count(*) AS row_count
    FROM (SELECT {unpivot_string_columns(strings)} FROM {fitted or table}) GROUP BY ALL
), gate AS (
    SELECT column_name, sum(row_count)::BIGINT AS total, count(*) AS level_count, {gate} AS kept
    FROM counts GROUP BY column_name
), ranks AS (
    SELECT *, row_number() OVER (PARTITION BY place ORDER BY row_count DESC, encode(level_text)) - 1 AS level_index
    FROM counts JOIN gate USING (column_name) WHERE kept
), vocabulary AS (
    SELECT *, CASE WHEN level_index < level_count - 1 THEN
        row_number() OVER (PARTITION BY level_index < level_count - 1 ORDER BY place, level_index) - 1
    END::INT AS slot
    FROM ranks
), fitted_numbers AS (
    SELECT *, avg(x) OVER (PARTITION BY place) AS fill_mean FROM (SELECT {unpivot_numeric_columns(numbers)} FROM {fitted or table})
), statistics AS (
    SELECT place, column_name, count(x) AS present_rows, count(*) - count(x) AS missing_rows,
           any_value(fill_mean) AS fill_mean,
           CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_samp(coalesce(x, fill_mean) - fill_mean) END AS deviation
    FROM fitted_numbers GROUP BY place, column_name
), scales AS (
    SELECT *, ((SELECT count(slot) FROM vocabulary) + row_number() OVER (ORDER BY place) - 1)::INT AS slot
    FROM statistics WHERE present_rows > 0
), layout AS (
    SELECT slot, column_name, level_text FROM vocabulary WHERE slot IS NOT NULL
    UNION ALL BY NAME SELECT slot, column_name, fill_mean, deviation FROM scales
), numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM {coded or table}
), string_cells AS (
    SELECT row_no, {row_id}, column_name, level_text, level_index, slot
    FROM (SELECT row_no, {row_id}, {unpivot_string_columns(strings)} FROM numbered)
    LEFT JOIN vocabulary USING (column_name, level_text)
), slots AS (
    SELECT row_no, {row_id}, slot, column_name, 1::DOUBLE AS value FROM string_cells WHERE slot IS NOT NULL
    UNION ALL
    SELECT row_no, {row_id}, slot, column_name, coalesce(coalesce(x, fill_mean) / nullif(deviation, 0), 0)
    FROM (SELECT row_no, {row_id}, {unpivot_numeric_columns(numbers)} FROM numbered) JOIN scales USING (column_name)
)"""


def nonzero_slots(table: str, **options: Sequence[str]) -> str:
    """Return a query for the row ID, slot and value of every non-zero feature slot in a table."""
    return f"{coding(table, **options)} SELECT {COLUMNS[table][0]}, slot, value FROM slots WHERE value <> 0"


def nearest_personas(**tables: str) -> str:
    """Return a WITH clause that assigns each row to its nearest persona.

    Each keyword names a CTE containing that table's rows with ``segment_id``, ``squared_distance`` and ``unseen``.
    """
    return coding(
        "campaign_contacts", strings=PERSONA_STRING_COLUMNS, gate="true"
    ) + "".join(
        f"""
, {name}_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM {table}
), {name}_terms AS (
    SELECT row_no, segment_id, 0 AS place, ours.level_index IS NULL AS unseen,
           CASE WHEN ours.slot = theirs.slot THEN 0 ELSE (ours.slot IS NOT NULL)::INT + (theirs.slot IS NOT NULL)::INT
           END AS term
    FROM (FROM (SELECT row_no, {unpivot_string_columns(PERSONA_STRING_COLUMNS)} FROM {name}_rows)
          LEFT JOIN vocabulary USING (column_name, level_text)) ours
    JOIN (FROM (SELECT segment_id, {unpivot_string_columns(PERSONA_STRING_COLUMNS)} FROM segment_personas)
          LEFT JOIN vocabulary USING (column_name, level_text)) theirs USING (column_name)
    UNION ALL
    SELECT row_no, segment_id, ours.place + 1, false,
           coalesce(((coalesce(ours.x, fill_mean) - coalesce(theirs.x, fill_mean)) / nullif(deviation, 0)) ** 2, 0)
    FROM (SELECT row_no, {unpivot_numeric_columns(CONTACT_NUMERIC_COLUMNS)} FROM {name}_rows) ours
    JOIN (SELECT segment_id, {unpivot_numeric_columns(CONTACT_NUMERIC_COLUMNS)} FROM segment_personas) theirs USING (column_name)
    JOIN scales USING (column_name)
), {name} AS (
    FROM {name}_rows JOIN (
        SELECT row_no, segment_id, list_sum(list(term ORDER BY place)) AS squared_distance, bool_or(unseen) AS unseen
        FROM {name}_terms GROUP BY row_no, segment_id
    ) USING (row_no)
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY squared_distance, segment_id) = 1
)""" for name, table in tables.items()
    )


def _unnest_column_names(columns: Sequence[str]) -> str:
    return f"unnest(range({len(columns)})) AS place, unnest({list(columns)}::VARCHAR[]) AS column_name"
