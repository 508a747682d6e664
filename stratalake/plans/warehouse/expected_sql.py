"""DuckDB SQL queries defining the expected output of the warehouse jobs."""

from stratalake.plans.sql_fragments import (
    INDICATOR_MEMBERS,
    LANDED_FEATURES,
    LANDED_OBSERVATIONS,
    QUAKE_MEMBERS,
    extend_dimension_sql,
    not_nan,
)

RESUME_QUAKE_LOAD_AFTER_STOP = f"""
WITH {QUAKE_MEMBERS}
SELECT dt, time, {not_nan("raw_magnitude")} AS magnitude,
       places.member_id AS place_id, alerts.member_id AS alert_id, types.member_id AS type_id
FROM features
LEFT JOIN places ON place = places.member
LEFT JOIN alerts ON alert = alerts.member
LEFT JOIN types ON type = types.member
WHERE dt IS NOT NULL
QUALIFY run_date = max(run_date) OVER (PARTITION BY dt)
UNION ALL
SELECT dt, time, magnitude, place_id, alert_id, type_id
FROM stored_quake_facts ANTI JOIN features USING (dt)
"""

RESUME_INDICATOR_LOAD_AFTER_STOP = f"""
WITH {INDICATOR_MEMBERS},
loaded AS (
    SELECT c.member_id AS country_id, i.member_id AS indicator_id, value, year
    FROM observations
    JOIN countries c ON c.member = country_code
    JOIN indicators i ON i.member = indicator_code
    WHERE dataset IN ('gdp', 'population') AND NOT isnan(value) AND year IS NOT NULL
      AND run_date = greatest(run_date, c.arrival.run_date, i.arrival.run_date)
    QUALIFY run_date = max(run_date) OVER (PARTITION BY year)
)
SELECT * FROM loaded
UNION ALL
SELECT country_id, indicator_id, value, year
FROM stored_indicator_facts ANTI JOIN loaded USING (year)
"""

LOAD_STAR_FROM_ANY_TABLE = f"""
WITH batches AS (
    SELECT 1 AS batch, * FROM events WHERE ts < '2024-01-20'
    UNION ALL
    SELECT 2, * FROM events WHERE ts >= '2024-01-15 12:00:00'
),
users AS ({extend_dimension_sql(
    "SELECT '', 0 WHERE false",
    "SELECT user_id, struct_pack(batch, event_id) FROM batches",
    "USR-",
    4,
)})
SELECT event_id, ts, value, member_id AS user_key, ts::DATE AS dt
FROM batches LEFT JOIN users ON user_id = member
QUALIFY batch = max(batch) OVER (PARTITION BY dt)
"""

COMPACT_FACT_PARTITIONS = """
SELECT dt, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after, min(time) AS first_time,
       max(time) AS last_time, sum(sig)::BIGINT AS sig_sum
FROM (SELECT *, count(*) AS copies FROM stored_quake_facts GROUP BY ALL) GROUP BY dt
"""

REGISTER_LAKE_TABLES = """
SELECT 'dim_place' AS table_name, '' AS partition_name, count(*) AS row_count FROM stored_places
UNION ALL SELECT 'dim_alert', '', count(*) FROM stored_alerts
UNION ALL SELECT 'dim_type', '', count(*) FROM stored_types
UNION ALL SELECT 'dim_country', '', count(*) FROM stored_countries
UNION ALL SELECT 'dim_indicator', '', count(*) FROM stored_indicators
UNION ALL SELECT 'fact_earthquake', 'dt=' || dt, count(*) FROM stored_quake_facts GROUP BY dt
UNION ALL SELECT 'fact_indicator', 'year=' || year, count(*)
FROM stored_indicator_facts GROUP BY year
"""

STAR_INTEGRITY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS id_column,
           (SELECT count(*) FROM {facts}) AS facts,
           (SELECT count(*) FROM {facts} WHERE {column} IS NULL) AS null_facts,
           count({column}) AS orphan_facts, count(DISTINCT {column}) AS orphan_ids,
           (SELECT count(*) FROM {dimension}) AS members,
           (SELECT count(*) FROM {dimension} ANTI JOIN {facts} USING ({column})) AS unused_members
    FROM {facts} ANTI JOIN {dimension} USING ({column})"""
    for column, facts, dimension in (
        ("place_id", "stored_quake_facts", "stored_places"),
        ("alert_id", "stored_quake_facts", "stored_alerts"),
        ("type_id", "stored_quake_facts", "stored_types"),
        ("country_id", "stored_indicator_facts", "stored_countries"),
        ("indicator_id", "stored_indicator_facts", "stored_indicators"),
    )
)

FACT_PARTITION_CALENDAR = """
WITH present AS (SELECT dt, count(*) AS stored FROM stored_quake_facts GROUP BY dt),
calendar AS (
    SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM present
),
around AS (
    SELECT dt, stored,
           (SELECT max(dt) + 1 FROM present p WHERE p.dt < c.dt) AS since,
           (SELECT min(dt) FROM present p WHERE p.dt > c.dt) AS until,
           (SELECT count(*) FROM present p WHERE p.dt BETWEEN c.dt - 30 AND c.dt) AS days
    FROM calendar c LEFT JOIN present USING (dt)
)
SELECT dt, coalesce(stored, 0) AS facts, if(stored IS NULL, since, NULL) AS gap_start,
       if(stored IS NULL, until - since, NULL)::INT AS gap_days, days::INT AS days_present_31
FROM around
"""


def _summary_per_delivery_sql(
    delivery_expr: str, num_deliveries: int, summary_sql: str
) -> str:
    """Return SQL that runs ``summary_sql`` over the cumulative responses after each delivery."""
    return " UNION ALL ".join(
        f"""(
        WITH delivered AS (SELECT *, {delivery_expr} AS delivery FROM feed_responses)
        SELECT {delivery} AS delivery, * FROM (
            WITH feed_responses AS (SELECT * FROM delivered WHERE delivery <= {delivery})
            SELECT * FROM ({summary_sql})))"""
        for delivery in range(1, num_deliveries + 1)
    )


LOAD_NEW_QUAKE_RESPONSES = _summary_per_delivery_sql(
    """CASE WHEN run_date < '2024-01-31' THEN 1
            WHEN run_date = '2024-01-31' THEN 4
            WHEN row_number() OVER (PARTITION BY dataset, run_date, feed_id, page
                                    ORDER BY fetched_at, response_id) = 1 THEN 2
            ELSE 3 END""",
    4,
    f"""
    WITH {LANDED_FEATURES}
    SELECT time::DATE AS dt, run_date, count(*) AS facts, sum(sig)::BIGINT AS sig_sum,
           count(DISTINCT place) AS places,
           count(*) FILTER (time BETWEEN '2024-01-11 12:00:00' AND '2024-02-10 12:00:00')
               AS mart_rows
    FROM landed_features WHERE time IS NOT NULL GROUP BY 1, 2
    QUALIFY run_date = max(run_date) OVER (PARTITION BY dt)""",
)

LOAD_NEW_INDICATOR_RESPONSES = _summary_per_delivery_sql(
    "CASE WHEN run_date >= '2024-02-10' THEN 2 WHEN dataset = 'gdp' AND page > 1 THEN 3 ELSE 1 END",
    3,
    f"""
    WITH {LANDED_OBSERVATIONS},
    countries AS (
        SELECT country_code, min(run_date) AS since FROM landed_observations
        WHERE dataset = 'gdp' GROUP BY 1
    ),
    indicators AS (
        SELECT item->>'$.id' AS indicator_code, min(run_date) AS since FROM landed_records
        WHERE dataset = 'indicator_metadata' GROUP BY 1
    ),
    judged AS (
        SELECT year, run_date, country_code,
               coalesce(countries.since <= run_date AND indicators.since <= run_date, false) AS ok,
               max(CASE WHEN ok THEN run_date END) OVER (PARTITION BY year) AS holder
        FROM landed_observations
        LEFT JOIN countries USING (country_code) LEFT JOIN indicators USING (indicator_code)
        WHERE value IS NOT NULL AND year IS NOT NULL
    )
    SELECT year, holder AS run_date, count(*) FILTER (ok AND judged.run_date = holder) AS facts,
           count(DISTINCT country_code) FILTER (ok AND judged.run_date = holder) AS countries,
           count(*) FILTER (NOT ok) AS unmatched
    FROM judged GROUP BY 1, 2""",
)

SERVE_MART_THROUGH_FAILED_PUBLISH = """
WITH succeeded AS (
    SELECT number, day::DATE + INTERVAL 12 HOURS AS as_of
    FROM (VALUES (1, '2023-08-01'), (3, '2023-08-08'), (4, '2023-08-15')) tried(number, day)
    WHERE EXISTS (SELECT 1 FROM stored_quake_facts WHERE dt BETWEEN day::DATE - 30 AND day::DATE)
),
served AS (
    SELECT attempt::INT AS attempt, max(as_of) AS as_of
    FROM range(1, 5) attempts(attempt) JOIN succeeded ON number <= attempt GROUP BY 1
)
SELECT attempt, magnitude, time, updated, tsunami, sig, longitude, latitude, depth, place, alert,
       event_type AS type
FROM served JOIN stored_quake_facts ON time BETWEEN as_of - INTERVAL 30 DAYS AND as_of
LEFT JOIN stored_places USING (place_id)
LEFT JOIN stored_alerts USING (alert_id)
LEFT JOIN stored_types USING (type_id)
"""
