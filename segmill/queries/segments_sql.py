"""DuckDB SQL for the queries in :mod:`segmill.queries.segments` that have exact results."""

from segmill.queries.common_sql import (
    CONTACT_NUMERIC_COLUMNS,
    PERSONA_STRING_COLUMNS,
    unpivot_string_columns,
    nearest_personas,
    unpivot_numeric_columns,
)

_ASSIGNED_CTE = nearest_personas(assigned="campaign_contacts")

KMEANS_ASSIGN_NEAREST = (
    f"{_ASSIGNED_CTE} SELECT contact_id, segment_id, squared_distance FROM assigned"
)

SEGMENT_DEFINING_FEATURES = f"""{_ASSIGNED_CTE}
, cells AS (
    SELECT slot, segment_id, sum(value) AS total, sum(value * value) AS squares
    FROM slots JOIN (SELECT DISTINCT contact_id, segment_id FROM assigned) USING (contact_id) GROUP BY ALL
), sums AS (
    SELECT slot, sum(total * total / n) AS of_means, sum(squares) AS of_rows,
           sum(total) ** 2 / (SELECT count(*) FROM assigned) AS of_grand_mean
    FROM cells JOIN (SELECT segment_id, count(*) AS n FROM assigned GROUP BY ALL) USING (segment_id) GROUP BY slot
)
SELECT slot, column_name, level_text, (of_means - of_grand_mean) / (of_rows - of_grand_mean) AS explained_share
FROM layout LEFT JOIN sums USING (slot)"""

SEGMENT_POPULATION_SHIFT = f"""{nearest_personas(assigned="campaign_contacts", delivered="new_contacts")}
SELECT *, (new_share - old_share) * ln(new_share / old_share) AS shift
FROM (
    SELECT segment_id, count(*) / (SELECT count(*) FROM assigned) AS old_share, avg(squared_distance) AS old_distance
    FROM assigned GROUP BY segment_id
) FULL JOIN (
    SELECT segment_id, count(*) / (SELECT count(*) FROM delivered) AS new_share, avg(squared_distance) AS new_distance
    FROM delivered GROUP BY segment_id
) USING (segment_id)"""

SEGMENT_TARGET_CROSSTAB = f"""{_ASSIGNED_CTE}
SELECT *, row_count / sum(row_count) OVER (PARTITION BY segment_id) AS segment_share,
       row_count / sum(row_count) OVER (PARTITION BY subscribed) AS target_share
FROM (SELECT segment_id, subscribed, count(*) AS row_count FROM assigned GROUP BY ALL)"""

SEGMENT_NUMERIC_PROFILE = f"""{_ASSIGNED_CTE}
SELECT segment_id, column_name, count(*) AS row_count, count(*) - count(x) AS missing_rows, avg(x) AS mean_value,
       stddev_samp(x) AS deviation, min(x) AS min_value, max(x) AS max_value
FROM (SELECT segment_id, {unpivot_numeric_columns(CONTACT_NUMERIC_COLUMNS)} FROM assigned) GROUP BY ALL"""

SEGMENT_CATEGORY_PROFILE = f"""{_ASSIGNED_CTE}
, cells AS (
    SELECT segment_id, column_name, level_text, count(*) AS row_count
    FROM (SELECT segment_id, {unpivot_string_columns(PERSONA_STRING_COLUMNS)} FROM assigned) GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY segment_id, column_name) AS segment_share,
       segment_share * (SELECT count(*) FROM assigned)
       / sum(row_count) OVER (PARTITION BY column_name, level_text) AS lift
FROM cells"""

SEGMENT_EXEMPLARS = f"""{_ASSIGNED_CTE}
SELECT segment_id, row_number() OVER (PARTITION BY segment_id ORDER BY squared_distance, contact_id)::INT AS rank_no,
       contact_id, squared_distance
FROM (SELECT DISTINCT segment_id, contact_id, squared_distance FROM assigned) QUALIFY rank_no <= 10"""

SEGMENT_OUTLIERS = f"""{_ASSIGNED_CTE}
SELECT contact_id, segment_id, squared_distance, cutoff
FROM assigned JOIN (
    SELECT segment_id, list_sort(list(squared_distance))[(99 * count(*) + 99) // 100] AS cutoff
    FROM assigned GROUP BY segment_id
) USING (segment_id)
WHERE squared_distance > cutoff"""

SEGMENT_MIX_BY_CAMPAIGN = f"""{_ASSIGNED_CTE}
SELECT *, contact_count / sum(contact_count) OVER (PARTITION BY campaign_id, month_start) AS month_share
FROM (
    SELECT campaign_id, date_trunc('month', contacted_at)::DATE AS month_start, segment_id,
           count(DISTINCT contact_id) AS contact_count, count(DISTINCT prospect_id) AS prospect_count
    FROM assigned GROUP BY ALL
)"""

SEGMENT_TRANSITIONS = f"""{_ASSIGNED_CTE}
, moves AS (
    SELECT lag(segment_id) OVER (PARTITION BY prospect_id ORDER BY contacted_at, contact_id) AS from_segment_id,
           segment_id AS to_segment_id
    FROM (SELECT DISTINCT contact_id, prospect_id, contacted_at, segment_id FROM assigned)
    WHERE prospect_id IS NOT NULL AND contacted_at IS NOT NULL
)
SELECT *, move_count / sum(move_count) OVER (PARTITION BY from_segment_id) AS from_share
FROM (SELECT *, count(*) AS move_count FROM moves WHERE from_segment_id IS NOT NULL GROUP BY ALL)"""

UPSERT_SEGMENT_ASSIGNMENTS = f"""{nearest_personas(assigned="campaign_contacts", delivered="new_contacts")}
SELECT DISTINCT contact_id, segment_id, squared_distance,
       if(contact_id IN (SELECT contact_id FROM assigned), 'corrected', 'added') AS origin
FROM delivered WHERE NOT unseen
UNION ALL
SELECT DISTINCT contact_id, segment_id, squared_distance, 'original'
FROM assigned WHERE contact_id NOT IN (SELECT contact_id FROM delivered WHERE NOT unseen)"""

PROSPECT_HISTORIES = """
WITH merged AS (
    FROM campaign_contacts ANTI JOIN new_contacts USING (contact_id) UNION FROM new_contacts
)
SELECT prospect_id, count(*) AS contact_count,
    (max(max(contacted_at)::DATE) OVER () - max(contacted_at)::DATE)::INT AS idle_days,
    avg(age) AS mean_age, avg(balance) FILTER (NOT isnan(balance)) AS mean_balance, avg(duration_s) AS mean_duration_s,
    avg(yearly_spend) FILTER (NOT isnan(yearly_spend)) AS mean_yearly_spend
FROM merged WHERE prospect_id IS NOT NULL GROUP BY prospect_id"""
