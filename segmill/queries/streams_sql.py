"""DuckDB SQL equivalents of the final output of each job in :mod:`segmill.queries.streams`."""

from segmill.queries.common_sql import nearest_personas
from segmill.queries.features_sql import FEATURE_SLOT_LAYOUT
from segmill.queries.uploads import MARKETING_FIELDS
from segmill.queries.uploads_sql import typed_records

_DELIVERED_CTE = nearest_personas(delivered="new_contacts")

STREAM_CSV_INGEST = typed_records("marketing", MARKETING_FIELDS)

STREAM_FEATURE_STATISTICS = FEATURE_SLOT_LAYOUT

STREAM_ASSIGN_SEGMENTS = f"{_DELIVERED_CTE} SELECT contact_id, segment_id, squared_distance FROM delivered WHERE NOT unseen"

STREAM_DAILY_SEGMENT_COUNTS = f"""{_DELIVERED_CTE}
SELECT contacted_at::DATE AS contact_day, segment_id, count(*) AS contact_count,
       avg(squared_distance) AS mean_squared_distance
FROM (SELECT DISTINCT ON (contact_id) * FROM delivered WHERE NOT unseen AND contacted_at IS NOT NULL) GROUP BY ALL"""

STREAM_CURRENT_SEGMENT = f"""{_DELIVERED_CTE}
SELECT prospect_id, contact_id, segment_id FROM delivered
WHERE NOT unseen AND prospect_id IS NOT NULL AND contacted_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY prospect_id ORDER BY contacted_at DESC, contact_id DESC) = 1"""
