"""DuckDB SQL for the deterministic queries in :mod:`segmill.queries.jobs`."""

from segmill.queries.common_sql import (
    COLUMNS,
    CONTACT_NUMERIC_COLUMNS,
    CONTACT_STRING_COLUMNS,
    coding,
    csv_round_trip,
    filled,
    nearest_personas,
    nonzero_slots,
)

BUILD_FEATURE_TABLE = nonzero_slots("campaign_contacts")

FEATURE_MANIFEST_RELOAD = " UNION ALL ".join(
    f"""({coding(table)}
    SELECT '{table}' AS table_name, '{list_name}' AS list_name, unnest(range({len(columns)}))::INT AS list_position,
           unnest({list(columns)}) AS column_name, (SELECT count(*) FROM {table}) AS row_count,
           (SELECT count(*) FROM layout)::INT AS width)"""
    for table in ("voyage_passengers", "campaign_contacts")
    for list_name, columns in zip(("categorical", "numeric"), COLUMNS[table][1:])
)

EXPORT_RESULT_CSV = f"""{nearest_personas(assigned="campaign_contacts")}
SELECT contact_id, {", ".join(f"{name}::DOUBLE AS {name}" for name in CONTACT_NUMERIC_COLUMNS)},
       {", ".join(f"{csv_round_trip(filled(name))} AS {name}" for name in CONTACT_STRING_COLUMNS)},
       {csv_round_trip("subscribed")} AS subscribed, segment_id AS prediction
FROM assigned"""

VALIDATE_JOB_SETTINGS = r"""
WITH requests AS (
    SELECT request_id, coalesce(dataset, 'digits') AS dataset, coalesce(algorithm, 'GMM') AS algorithm,
           coalesce(k, '10') AS k, coalesce(random_state, '3') AS seed, coalesce(target_column, 'label') AS target
    FROM job_settings
), headers AS (
    SELECT dataset, file_id, string_split(line_text, ',') AS names
    FROM (SELECT dataset, min(file_id) AS file_id, 1 AS line_no FROM csv_lines GROUP BY dataset)
    LEFT JOIN csv_lines USING (dataset, file_id, line_no)
)
SELECT request_id, file_id IS NOT NULL AS dataset_ok, algorithm IN ('GMM', 'KMeans') AS algorithm_ok,
       coalesce(regexp_full_match(k, '[+-]?\d+') AND TRY_CAST(k AS INT) >= 2, false) AS k_ok,
       regexp_full_match(seed, '[+-]?\d+') AND TRY_CAST(seed AS BIGINT) IS NOT NULL AS random_state_ok,
       coalesce(target = '' OR list_contains(names, target), false) AS target_ok,
       dataset_ok AND algorithm_ok AND k_ok AND random_state_ok AND target_ok AS runnable
FROM requests LEFT JOIN headers USING (dataset)"""
