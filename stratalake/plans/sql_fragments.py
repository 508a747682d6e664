"""Shared SQL fragments for the ``expected_sql`` modules.

Those modules define each job's expected output in plain DuckDB SQL, over views named after the
input tables. They favour readability over performance, and the tests compare each job against them.
"""

from __future__ import annotations

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
SEPARATOR_PATTERN = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"


def finite(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with NULL."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def not_nan(expr: str) -> str:
    """Return SQL that replaces NaN with NULL."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields NULL on a zero denominator or non-finite result."""
    return finite(f"({numerator}) / nullif({denominator}, 0)")


def strip(text: str, whitespace_pattern: str = WHITESPACE_PATTERN) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{whitespace_pattern}+|{whitespace_pattern}+$', '', 'g')"


def region(place: str, whitespace_pattern: str = WHITESPACE_PATTERN) -> str:
    """Return SQL that extracts the trimmed text after the last comma."""
    return strip(f"string_split({place}, ',')[-1]", whitespace_pattern)


def year(period: str) -> str:
    """Return SQL that parses a four-digit period as a year, yielding NULL otherwise."""
    return (
        f"CASE WHEN regexp_full_match({period}, '[0-9]{{4}}') THEN {period}::BIGINT END"
    )


def distance_km(left: str, right: str) -> str:
    """Return SQL for the haversine distance in km between the rows of two table aliases."""
    return f"""2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians({left}.latitude - {right}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
        * pow(sin(radians({left}.longitude - {right}.longitude) / 2), 2))))"""


def extend_dimension_sql(
    existing_sql: str, incoming_sql: str, prefix: str, width: int
) -> str:
    """Return SQL for ``member_id``, ``member`` and ``arrival`` after an insert-only dimension load.

    ``existing_sql`` selects surrogate and natural keys; ``incoming_sql`` selects natural keys and
    their arrival order. ``arrival`` is null for existing members.
    """
    return f"""
    SELECT member_id, member, NULL AS arrival FROM ({existing_sql}) old(member_id, member)
    UNION ALL
    SELECT printf('{prefix}%0{width}d', row_number() OVER (ORDER BY min(arrival), member) + (
               SELECT coalesce(max(replace(member_id, '{prefix}', '')::BIGINT), 0)
               FROM ({existing_sql}) old(member_id, member))),
           member, min(arrival)
    FROM ({incoming_sql}) seen(member, arrival)
    WHERE member IS NOT NULL AND member NOT IN (SELECT key FROM ({existing_sql}) old(member_id, key))
    GROUP BY member"""


EMPTY_DIMENSION = "SELECT '', '' WHERE false"

LANDED = """
parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM feed_responses
),
landed AS (
    SELECT *,
           CASE WHEN dataset = 'earthquake' THEN document->'$.metadata' ELSE document->'$[0]' END
               AS header,
           CASE WHEN dataset = 'earthquake' THEN document->'$.features' ELSE document->'$[1]' END
               AS payload,
           CASE WHEN json_type(payload) = 'ARRAY' THEN json_extract(payload, '$[*]') END AS items
    FROM parsed
    WHERE status = 200 AND json_valid(body)
    QUALIFY row_number() OVER (
        PARTITION BY dataset, run_date, feed_id, page ORDER BY fetched_at DESC, response_id DESC
    ) = 1
),
landed_records AS (
    SELECT dataset, run_date, feed_id, page,
           (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS item
    FROM landed
)"""

LANDED_FEATURES = f"""{LANDED},
landed_features AS (
    SELECT run_date, feed_id, page, pos,
           item->>'$.id' AS event_id,
           (item->>'$.properties.mag')::DOUBLE AS magnitude,
           epoch_ms((item->>'$.properties.time')::BIGINT) AS time,
           epoch_ms((item->>'$.properties.updated')::BIGINT) AS updated,
           (item->>'$.properties.tsunami')::BIGINT AS tsunami,
           (item->>'$.properties.sig')::BIGINT AS sig,
           try_cast(item->>'$.geometry.coordinates[0]' AS DOUBLE) AS longitude,
           try_cast(item->>'$.geometry.coordinates[1]' AS DOUBLE) AS latitude,
           try_cast(item->>'$.geometry.coordinates[2]' AS DOUBLE) AS depth,
           item->>'$.properties.place' AS place,
           item->>'$.properties.alert' AS alert,
           item->>'$.properties.type' AS type
    FROM landed_records WHERE dataset = 'earthquake'
)"""

LANDED_OBSERVATIONS = f"""{LANDED},
landed_observations AS (
    SELECT dataset, run_date, feed_id, page, pos,
           item->>'$.indicator.id' AS indicator_code,
           item->>'$.country.id' AS country_code,
           item->>'$.country.value' AS country_name,
           item->>'$.countryiso3code' AS iso3_code,
           item->>'$.date' AS period,
           {year("period")} AS year,
           (item->>'$.value')::DOUBLE AS value
    FROM landed_records WHERE dataset IN ('gdp', 'population')
)"""

FEATURES = f"""
features AS (
    SELECT feature_seq, run_date, id AS event_id,
           {finite("properties.mag")} AS magnitude,
           properties.time AS time_ms, properties.updated AS updated_ms,
           epoch_ms(properties.time) AS time, epoch_ms(properties.updated) AS updated,
           epoch_ms(properties.time)::DATE AS dt,
           {finite("geometry.coordinates[1]")} AS longitude,
           {finite("geometry.coordinates[2]")} AS latitude,
           {finite("geometry.coordinates[3]")} AS depth,
           properties.tsunami, properties.sig, properties.place, properties.type, properties.net,
           {region("properties.place")} AS region,
           properties.alert AS reported_alert, coalesce(properties.alert, 'unknown') AS alert,
           properties.mag AS raw_magnitude, geometry.coordinates,
           {{'run_date': run_date, 'seq': feature_seq}} AS arrival
    FROM quake_features
)"""

EVENTS = f"""{FEATURES},
newest AS (
    SELECT * FROM features WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY updated DESC NULLS LAST, feature_seq DESC) = 1
),
located AS (SELECT * FROM newest WHERE abs(longitude) <= 180 AND abs(latitude) <= 90)"""

OBSERVATIONS = f"""
observations AS (
    SELECT obs_seq, run_date, dataset, indicator.id AS indicator_code, country.id AS country_code,
           country.value AS country_name, countryiso3code AS iso3_code, date AS period,
           {year("date")} AS year, value, {{'run_date': run_date, 'seq': obs_seq}} AS arrival
    FROM indicator_observations
),
usable AS (
    SELECT * FROM observations
    WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL
      AND isfinite(value)
)"""

LATEST_VALUES = f"""{OBSERVATIONS},
figures AS (
    SELECT country_code, indicator_code, year, value, run_date FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY country_code, indicator_code, year ORDER BY arrival DESC) = 1
),
panel AS (
    SELECT country_code, year,
           max(value) FILTER (indicator_code = 'NY.GDP.MKTP.CD') AS gdp_usd,
           max(value) FILTER (indicator_code = 'SP.POP.TOTL') AS population,
           {safe_divide("gdp_usd", "population")} AS gdp_per_capita, max(run_date) AS last_run
    FROM figures WHERE indicator_code IN ('NY.GDP.MKTP.CD', 'SP.POP.TOTL')
    GROUP BY country_code, year
)"""

QUAKE_MEMBERS = f"""{FEATURES},
places AS ({extend_dimension_sql(
    "SELECT place_id, place FROM stored_places", "SELECT place, arrival FROM features", "PLC-", 4
)}),
alerts AS ({extend_dimension_sql(
    "SELECT alert_id, alert FROM stored_alerts", "SELECT alert, arrival FROM features", "ALT-", 2
)}),
types AS ({extend_dimension_sql(
    "SELECT type_id, event_type FROM stored_types", "SELECT type, arrival FROM features", "TYP-", 2
)})"""

INDICATOR_MEMBERS = f"""{OBSERVATIONS},
entries AS (SELECT *, {{'run_date': run_date, 'seq': entry_seq}} AS arrival FROM indicator_catalog),
countries AS ({extend_dimension_sql(
    "SELECT country_id, country_code FROM stored_countries",
    "SELECT country_code, arrival FROM observations WHERE dataset = 'gdp'",
    "CNT-",
    3,
)}),
indicators AS ({extend_dimension_sql(
    "SELECT indicator_id, indicator_code FROM stored_indicators",
    "SELECT id, arrival FROM entries",
    "IND-",
    3,
)})"""
