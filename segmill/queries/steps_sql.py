"""DuckDB SQL equivalents of the deterministic steps in :mod:`segmill.queries.steps`."""

from segmill.queries.common_sql import (
    COLUMNS,
    coding,
    csv_round_trip,
    filled,
    nonzero_slots,
    unpivot_numeric_columns,
)
from segmill.queries.features_sql import IMPUTE_MEAN, ENCODED_NEW_CONTACTS_CTE
from segmill.queries.uploads import FLOWER_FIELDS
from segmill.queries.uploads_sql import (
    INFER_CSV_SCHEMA,
    INGEST_ALL_DATASETS,
    typed_records,
)

_, _MEMBER_STRINGS, _MEMBER_NUMBERS = COLUMNS["member_profiles"]

SCAN_FLOWER_FILES = typed_records("flowers", FLOWER_FIELDS)

STAGE_ACCOUNT_FILES = f"""
SELECT field_no, column_name, data_type, record_count
FROM ({INFER_CSV_SCHEMA}) JOIN ({INGEST_ALL_DATASETS}) USING (dataset) WHERE dataset = 'accounts'"""

SCAN_PASSENGER_TABLE = "FROM voyage_passengers"

REPLACE_CONTACT_TABLE = "FROM new_contacts"

EXPORT_PASSENGERS = f"""
SELECT * REPLACE ({", ".join(f"{csv_round_trip(name)} AS {name}" for name in COLUMNS["voyage_passengers"][1])})
FROM voyage_passengers"""

STORE_PASSENGER_STEPS = (
    f"SELECT passenger_id, COLUMNS('_imputed$') FROM ({IMPUTE_MEAN})"
)

SCAN_FLOWER_FEATURES = (
    f"{coding('flower_samples')} SELECT sample_id, slot, value FROM slots"
)

NUMERIC_MEMBER_COLUMNS = (
    f"SELECT member_id, {', '.join(_MEMBER_NUMBERS)} FROM member_profiles"
)

CATEGORICAL_MEMBER_COLUMNS = (
    f"SELECT member_id, {', '.join(_MEMBER_STRINGS)} FROM member_profiles"
)

PASSENGERS_WITH_DOUBLES = f"""
SELECT * REPLACE ({", ".join(f"{name}::DOUBLE AS {name}" for name in ("survived", "pclass", "sib_sp", "parch"))})
FROM voyage_passengers"""

FILLED_MEMBER_COLUMNS = f"""
SELECT member_id, {", ".join(f"{filled(name)} AS {name}" for name in _MEMBER_STRINGS)} FROM member_profiles"""

SCORABLE_NEW_CONTACTS = f"{ENCODED_NEW_CONTACTS_CTE} SELECT * EXCLUDE (row_no) FROM numbered ANTI JOIN unseen USING (row_no)"

COUNT_CONTACTS = "SELECT count(*) AS row_count FROM campaign_contacts"

COUNT_DOCUMENT_LEVELS = (
    f"{coding('documents')} SELECT column_name, level_count FROM gate"
)

IMPUTED_FLOWER_VECTORS = f"""
SELECT sample_id, place::INT AS slot, coalesce(x, avg(x) OVER (PARTITION BY place)) AS value
FROM (SELECT sample_id, {unpivot_numeric_columns(COLUMNS["flower_samples"][2])} FROM flower_samples)"""

SCALED_MEMBER_VECTORS = (
    f"{coding('member_profiles', strings=())} SELECT member_id, slot, value FROM slots"
)

NUMERIC_LINE_ITEM_VECTORS = nonzero_slots("lineitem", strings=())

INDEXED_PART_LEVELS = f"""{coding("part")}
SELECT p_partkey, column_name, level_index::DOUBLE AS level_index FROM string_cells WHERE level_index IS NOT NULL"""

ONE_HOT_JOBS = nonzero_slots("campaign_contacts", strings=("job",), numbers=())

CATEGORY_PART_VECTORS = nonzero_slots("part", numbers=())

CATEGORY_MEMBER_VECTORS = nonzero_slots("member_profiles", numbers=())

PASSENGER_VECTORS = nonzero_slots("voyage_passengers")

ORDER_VECTORS = nonzero_slots("orders")
