"""DuckDB reference queries for the expected table contents after all files are merged, used to test the jobs."""

from tideloom.jobs.loads_sql import METER_FILES_LOAD, REQUEST_FILES_LOAD
from tideloom.plans.meters_sql import CLEAN_METER_READINGS
from tideloom.plans.requests_sql import LATEST_SAMPLES

REQUEST_SAMPLES_UPSERT = f"""
WITH stored AS ({LATEST_SAMPLES}),
winners AS (
    SELECT * FROM (
        FROM stored UNION ALL
        SELECT balancer_id, ts, requests, received_at
        FROM ({REQUEST_FILES_LOAD}) JOIN request_files USING (file_id, balancer_id)
    )
    QUALIFY row_number() OVER (PARTITION BY balancer_id, ts ORDER BY received_at DESC, requests DESC NULLS LAST) = 1
)
SELECT winners.*,
       CASE WHEN stored.received_at IS NULL THEN 'inserted'
            WHEN stored.received_at <> winners.received_at OR stored.requests IS DISTINCT FROM winners.requests
            THEN 'updated' ELSE 'kept' END AS outcome
FROM winners LEFT JOIN stored USING (balancer_id, ts)
"""

METER_HOURLY_REFRESH = f"""
SELECT meter_id, date_trunc('hour', ts) AS ts, count(*) AS n_readings, count(*) FILTER (added) AS n_added, avg(kw) AS y
FROM (
    SELECT *, false AS added FROM ({CLEAN_METER_READINGS})
    UNION ALL
    SELECT meter_id, ts, global_active_power, true FROM ({METER_FILES_LOAD})
    WHERE global_active_power IS NOT NULL
      AND file_id IN (SELECT min(file_id) FROM meter_files GROUP BY meter_id, file_text)
) GROUP BY 1, 2
"""
