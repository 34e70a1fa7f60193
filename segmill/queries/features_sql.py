"""DuckDB SQL for the queries in :mod:`segmill.queries.features`."""

from segmill.queries.common_sql import (
    COLUMNS,
    CONTACT_STRING_COLUMNS,
    coding,
    filled,
    nonzero_slots,
    present,
)

# Maps each table to its target column and the columns excluded from the features by data type.
_NON_FEATURE_COLUMNS = {
    "campaign_contacts": (
        "subscribed",
        "contact_id prospect_id campaign_id contacted_at received_at opted_in",
    ),
    "voyage_passengers": ("survived", "passenger_id"),
    "digit_images": ("label", "image_id"),
    "member_profiles": (
        "",
        "member_id joined_on visit_rate household_size stars lifetime_cents credit_limit is_active interests home",
    ),
}
_OPT_IN_NUMERIC_COLUMNS = (
    "visit_rate",
    "household_size",
    "stars",
    "lifetime_cents",
    "credit_limit",
)
_PASSENGER_NUMERIC_COLUMNS = COLUMNS["voyage_passengers"][2]
_WIDTH_SQL = "(SELECT count(*) FROM layout)::INT AS width"


def _impute_mean_sql(name: str) -> str:
    return f"coalesce({present(name)}, avg({present(name)}) OVER ()) AS {name}_imputed"


def _column_roles_sql(table: str) -> str:
    _, string_columns, numeric_columns = COLUMNS[table]
    target, ignored = _NON_FEATURE_COLUMNS[table]
    roles = {
        "categorical": string_columns,
        "numeric": numeric_columns,
        "target": target.split(),
        "ignored": ignored.split(),
    }
    values_sql = ", ".join(
        f"('{name}', '{role}', {position if role in ('numeric', 'categorical') else 'NULL'})"
        for role, columns in roles.items()
        for position, name in enumerate(columns)
    )
    return f"""
SELECT '{table}' AS table_name, column_name, column_role, role_position, missing_rows
FROM (VALUES {values_sql}) roles(column_name, column_role, role_position)
FULL JOIN (
    UNPIVOT (
        SELECT count_if(
            coalesce(COLUMNS(*)::VARCHAR, '') IN ('', if(typeof(COLUMNS(*)) IN ('DOUBLE', 'FLOAT'), 'nan', ''))
        )::BIGINT FROM {table}
    ) ON COLUMNS(*) INTO NAME column_name VALUE missing_rows
) USING (column_name)"""


COLUMN_ROLES = " UNION ALL ".join(map(_column_roles_sql, _NON_FEATURE_COLUMNS))

NUMERIC_COLUMN_STATISTICS = (
    f"{coding('member_profiles')} SELECT * EXCLUDE (place) FROM statistics"
)

IMPUTE_MEAN = f"""
SELECT passenger_id, survived::DOUBLE AS survived,
       {", ".join(f"{name}::DOUBLE AS {name}" for name in _PASSENGER_NUMERIC_COLUMNS)},
       {", ".join(map(_impute_mean_sql, _PASSENGER_NUMERIC_COLUMNS))}
FROM voyage_passengers"""

SCALE_NUMERIC_FEATURES = (
    f"{coding('voyage_passengers', strings=())} SELECT * EXCLUDE (row_no) FROM slots"
)

FEATURIZE_ALL_NUMBER_TYPES = f"""
{coding("member_profiles", strings=(), numbers=COLUMNS["member_profiles"][2] + _OPT_IN_NUMERIC_COLUMNS)}
SELECT member_id, column_name, value FROM slots"""

FILL_UNKNOWN_CATEGORIES = f"""
SELECT contact_id, {", ".join(f"{filled(name)} AS {name}" for name in CONTACT_STRING_COLUMNS)}, subscribed
FROM campaign_contacts"""

CARDINALITY_GATE = " UNION ALL ".join(
    f"({coding(table)} SELECT '{table}' AS table_name, column_name, total AS row_count, level_count, kept FROM gate)"
    for table in ("campaign_contacts", "voyage_passengers", "member_profiles")
)

CATEGORY_VOCABULARY = f"""{coding("member_profiles")}
SELECT column_name, level_text, row_count, level_index::INT AS level_index, slot IS NULL AS is_last FROM vocabulary"""

INDEX_CATEGORIES = f"""{coding("member_profiles")}
SELECT member_id, column_name, level_index::DOUBLE AS level_index FROM string_cells WHERE level_index IS NOT NULL"""

ONE_HOT_CATEGORIES = f"""{coding("campaign_contacts", numbers=())}
SELECT contact_id, column_name, slot AS hot_slot, {_WIDTH_SQL} FROM string_cells WHERE level_index IS NOT NULL"""

FEATURIZE_STRINGS_ONLY = (
    f"{coding('documents')} SELECT doc_id, slot, column_name, {_WIDTH_SQL} FROM slots"
)

FEATURE_SLOT_LAYOUT = f"{coding('campaign_contacts')} FROM layout"

FEATURIZE_WIDE_TABLE = nonzero_slots("digit_images")

FEATURIZE_AWKWARD_TABLE = f"""{coding("member_profiles")}
SELECT member_id, slot, value, {_WIDTH_SQL} FROM slots WHERE value <> 0"""

ENCODED_NEW_CONTACTS_CTE = f"""{coding("campaign_contacts", coded="new_contacts")}
, unseen AS (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS causes
    FROM string_cells JOIN gate USING (column_name) WHERE kept AND level_index IS NULL
)"""

APPLY_FITTED_FEATURES = f"""{ENCODED_NEW_CONTACTS_CTE}
SELECT contact_id, slot, value FROM slots ANTI JOIN unseen USING (row_no) WHERE value <> 0"""

UNSEEN_CATEGORY_REPORT = f"""{ENCODED_NEW_CONTACTS_CTE}
SELECT column_name, level_text, count(*) AS row_count, count(*) FILTER (causes = 1) AS only_cause_rows
FROM unseen GROUP BY ALL"""

REFRESH_FITTED_FEATURES = f"""
{coding("campaign_contacts", fitted="(FROM campaign_contacts UNION ALL FROM new_contacts)")} FROM layout"""

FEATURE_DRIFT_REPORT = f"""
SELECT slot, column_name, level_text, old_sum / (SELECT count(*) FROM campaign_contacts) AS old_mean,
       coalesce(new_sum, 0) / (SELECT nullif(count(*), 0) FROM new_contacts) AS new_mean
FROM ({FEATURE_SLOT_LAYOUT})
JOIN ({coding("campaign_contacts")} SELECT slot, sum(value) AS old_sum FROM slots GROUP BY slot) USING (slot)
LEFT JOIN ({ENCODED_NEW_CONTACTS_CTE} SELECT slot, sum(value) AS new_sum FROM slots GROUP BY slot) USING (slot)"""
