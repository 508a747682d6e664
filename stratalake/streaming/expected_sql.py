"""DuckDB SQL for the expected output of the streaming jobs after all input has been processed."""

from stratalake.plans.sql_fragments import (
    EVENTS,
    FEATURES,
    LATEST_VALUES,
    LANDED_FEATURES,
    EMPTY_DIMENSION,
    OBSERVATIONS,
    extend_dimension_sql,
    safe_divide,
)

_FIRST_OF_EVENT = (
    "QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1"
)

STREAM_QUAKE_FILES_TO_SILVER = f"""
WITH {LANDED_FEATURES},
places AS ({extend_dimension_sql(
    EMPTY_DIMENSION,
    "SELECT place, struct_pack(run_date, feed_id, page, pos) FROM landed_features",
    "PLC-",
    4,
)})
SELECT time::DATE AS dt, run_date, time, magnitude, member_id AS place_id, place
FROM landed_features LEFT JOIN places ON place = member
WHERE time IS NOT NULL
QUALIFY run_date = max(run_date) OVER (PARTITION BY dt)
"""

STREAM_TRAILING_QUAKE_MART = f"""
WITH {EVENTS}
SELECT event_id, magnitude, time, updated, tsunami, sig, longitude, latitude, depth, place, alert,
       type
FROM newest WHERE time BETWEEN '2024-01-11 12:00:00' AND '2024-02-10 12:00:00'
"""

STREAM_DISTINCT_EVENT_VERSIONS = f"""
WITH {FEATURES}
SELECT feature_seq, event_id, updated, run_date, time, magnitude, place
FROM features WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id, updated ORDER BY arrival) = 1
"""

STREAM_SLIDING_ACTIVITY = f"""
WITH {FEATURES},
firsts AS (SELECT * FROM features WHERE event_id IS NOT NULL AND time IS NOT NULL {_FIRST_OF_EVENT})
SELECT dt - age::INT AS window_start, dt - age::INT + 30 AS window_end, alert, count(*) AS events,
       count(*) FILTER (magnitude >= 5) AS strong_events, max(magnitude) AS max_magnitude
FROM firsts, range(30) ages(age) GROUP BY 1, 2, 3
"""

STREAM_ALERT_ESCALATIONS = f"""
WITH {FEATURES},
levelled AS (
    SELECT *, ['green', 'yellow', 'orange', 'red'] AS levels, list_position(levels, alert) AS level,
           max(level) OVER (
               PARTITION BY event_id ORDER BY arrival
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak
    FROM features WHERE event_id IS NOT NULL
)
SELECT event_id, alert, levels[peak] AS previous_alert, run_date, feature_seq, magnitude
FROM levelled WHERE level > coalesce(peak, 1)
"""

STREAM_SWARM_SESSIONS = f"""
WITH {FEATURES},
firsts AS (
    SELECT * FROM features WHERE event_id IS NOT NULL AND time IS NOT NULL AND place IS NOT NULL
    {_FIRST_OF_EVENT}
),
paused AS (
    SELECT *, time_ms - lag(time_ms) OVER (PARTITION BY region ORDER BY time) AS pause FROM firsts
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 6 * 3600000) OVER (PARTITION BY region ORDER BY time)
        AS swarm
    FROM paused
)
SELECT region, min(time) AS started, max(time) AS ended, count(*) AS events,
       max(magnitude) AS max_magnitude
FROM numbered GROUP BY region, swarm HAVING count(*) >= 3
"""

STREAM_LATE_EVENTS = f"""
WITH {FEATURES},
firsts AS (
    SELECT * FROM features WHERE event_id IS NOT NULL AND time IS NOT NULL {_FIRST_OF_EVENT}
),
judged AS (
    SELECT event_id, run_date, time, dt,
           (SELECT max(time_ms) FROM features f WHERE f.run_date < firsts.run_date) - time_ms
               AS late_by_ms
    FROM firsts
)
SELECT * FROM judged WHERE late_by_ms > 24 * 3600000
"""

STREAM_MACRO_MART = f"WITH {LATEST_VALUES} SELECT * FROM panel"

STREAM_PAIR_GDP_POPULATION = f"""
WITH {OBSERVATIONS}
SELECT run_date, country_code, year,
       arg_min(value, obs_seq) FILTER (dataset = 'gdp') AS gdp_usd,
       arg_min(value, obs_seq) FILTER (dataset = 'population') AS population,
       {safe_divide("gdp_usd", "population")} AS gdp_per_capita,
       CASE WHEN gdp_usd IS NULL THEN 'population_only' WHEN population IS NULL THEN 'gdp_only'
            ELSE 'both' END AS pairing
FROM usable
WHERE (dataset = 'gdp' AND indicator_code = 'NY.GDP.MKTP.CD')
   OR (dataset = 'population' AND indicator_code = 'SP.POP.TOTL')
GROUP BY run_date, country_code, year
"""
