"""DuckDB reference queries defining the expected output of each pipeline step."""

from sensorlake.queries import common_sql as common
from sensorlake.queries.common_sql import FLAT_COLUMNS, RUN_TIME

POLLED_STATIONS = f"""
WITH {common.NEAR_CENTRE}
SELECT location_id FROM near_centre ORDER BY distance_m, location_id LIMIT 5
"""

READINGS_NEAR_CENTRE = f"""
WITH {common.NEAR_CENTRE}
FROM bronze_readings SEMI JOIN near_centre USING (location_id)
"""

CONVERTED_ITEMS = f"WITH {common.CONVERTED} SELECT {FLAT_COLUMNS}, response_id, item_index FROM converted"

VALID_ITEMS = f"WITH {common.VALID_ITEMS} SELECT {FLAT_COLUMNS}, response_id, item_index FROM valid_items"

FLAT_FEED = f"WITH {common.FEED} SELECT {FLAT_COLUMNS} FROM feed"

UNIONED_FEEDS = f"""
SELECT 'bronze' AS feed, * FROM bronze_readings
UNION ALL SELECT 'source', *, NULL FROM ({FLAT_FEED})
"""

UNIONED_BATCHES = f"""
WITH {common.VALID_ITEMS}
FROM bronze_readings UNION ALL SELECT {FLAT_COLUMNS}, batch_id FROM valid_items
"""

RESPONSE_BATCHES = (
    f"WITH {common.RESPONSES} SELECT response_id, batch_id FROM responses"
)

BRONZE_ROWS = "SELECT * FROM bronze_readings"

UPLOADED_ROWS = f"WITH {common.UPLOADED} FROM uploaded"

PARSED_ROWS = f"WITH {common.PARSED} FROM parsed"

DATED_ROWS = (
    f"WITH {common.PARSED} SELECT *, timestamp_casted::DATE AS ingest_date FROM parsed"
)

SILVER_ROWS = f"WITH {common.SILVER} FROM silver"

CONFORMED_ROWS = (
    f"WITH {common.TIMED} SELECT *, utc_timestamp::DATE AS ingest_date FROM timed"
)

STAMPED_ROWS = (
    f"SELECT * EXCLUDE (batch_id), {RUN_TIME} AS last_updated FROM ({CONFORMED_ROWS})"
)

DEDUPLICATED_ROWS = f"WITH {common.FIRST_LANDED} FROM first_landed"

UNMATCHED_ROWS = f"""
WITH {common.PARSED}, {common.GOLD}
FROM parsed p ANTI JOIN gold g
  ON p.location_id = g.location_id AND p.sensor_id = g.sensor_id
  AND p.timestamp_casted = g.utc_timestamp
"""

GOLD_ROWS = f"WITH {common.GOLD} FROM gold"

LAST_WEEK_ROWS = f"{GOLD_ROWS} WHERE utc_timestamp >= {RUN_TIME} - INTERVAL 7 DAY"

CAPPED_ROWS = f"""
WITH {common.FIRST_LANDED}
SELECT * EXCLUDE (copies) FROM first_landed
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY utc_timestamp DESC, sensor_id) <= 1000
"""
