"""DuckDB SQL queries that define the expected output of the ingest jobs."""

from stratalake.plans.sql_fragments import LANDED, LANDED_FEATURES, LANDED_OBSERVATIONS

LAND_FEED_RESPONSES = f"""
WITH {LANDED}
SELECT response_id, r.dataset, r.run_date, r.feed_id, r.page,
       CASE WHEN r.status IS DISTINCT FROM 200 THEN 'failed'
            WHEN NOT coalesce(json_valid(r.body), false) THEN 'malformed'
            WHEN landed.dataset IS NULL THEN 'replaced'
            ELSE 'landed' END AS outcome,
       len(items) AS records
FROM feed_responses r LEFT JOIN landed USING (response_id)
"""

READ_EVENT_DOCUMENTS = f"WITH {LANDED_FEATURES} SELECT * FROM landed_features"

READ_OBSERVATION_ENVELOPES = (
    f"WITH {LANDED_OBSERVATIONS} SELECT * FROM landed_observations"
)

CURRENT_EVENTS_FROM_BRONZE = f"""
WITH {LANDED_FEATURES}
SELECT event_id, run_date, magnitude, time, updated, tsunami, sig, longitude, latitude, depth,
       place, coalesce(alert, 'unknown') AS alert, type
FROM landed_features WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY updated DESC NULLS LAST, (run_date, feed_id, page, pos) DESC
) = 1
"""

READ_CATALOG_SNAPSHOT = f"""
WITH {LANDED}
SELECT run_date, feed_id, page, pos,
       item->>'$.id' AS indicator_code, item->>'$.name' AS indicator_name,
       item->>'$.sourceNote' AS description, item->>'$.sourceOrganization' AS source_org
FROM landed_records
WHERE dataset = 'indicator_metadata'
  AND run_date = (SELECT max(run_date) FROM landed WHERE dataset = 'indicator_metadata')
"""

VALIDATE_BRONZE_DOCUMENTS = f"""
WITH {LANDED},
checked AS (
    SELECT *, CASE dataset
        WHEN 'earthquake' THEN
            ['$.properties.mag', '$.properties.place', '$.properties.time',
             '$.geometry.coordinates']
        WHEN 'indicator_metadata' THEN ['$.id', '$.name']
        ELSE ['$.country.id', '$.indicator.id', '$.date', '$.value'] END AS needed
    FROM landed_records
),
gaps AS (
    SELECT dataset, run_date, feed_id, page, pos,
           count(*) OVER (PARTITION BY dataset, run_date, feed_id, page, field) AS lacking
    FROM checked, unnest(needed) fields(field)
    WHERE coalesce(json_type(item, field), 'NULL') = 'NULL'
)
SELECT dataset, run_date, feed_id, page,
       CASE WHEN len(items) IS NULL THEN 'no_records'
            WHEN len(items) = 0 THEN 'empty'
            WHEN max(lacking) = len(items) THEN 'field_missing'
            ELSE 'ok' END AS verdict,
       len(items) AS records,
       CASE WHEN len(items) IS NOT NULL THEN count(DISTINCT pos) END AS incomplete_records
FROM landed LEFT JOIN gaps USING (dataset, run_date, feed_id, page)
GROUP BY dataset, run_date, feed_id, page, len(items)
"""

PAGE_COMPLETENESS_AUDIT = f"""
WITH {LANDED},
feeds AS (
    SELECT r.dataset, r.run_date, r.feed_id, count(*) AS responses,
           count(*) FILTER (r.status IS DISTINCT FROM 200) AS failures,
           count(items) AS usable_pages, coalesce(sum(len(items)), 0)::BIGINT AS records,
           max((header->>'$.pages')::BIGINT) AS declared_pages,
           max((header->>'$.total')::BIGINT) AS declared_records,
           list(usable.page) AS pages
    FROM feed_responses r
    LEFT JOIN (SELECT * FROM landed WHERE items IS NOT NULL) usable USING (response_id)
    GROUP BY ALL
),
gaps AS (
    SELECT * EXCLUDE (pages),
           list_filter(range(1, declared_pages + 1), lambda p: NOT list_contains(pages, p))::INT[]
               AS missing_pages
    FROM feeds
)
SELECT *, coalesce(len(missing_pages) = 0 AND records = declared_records, false) AS complete
FROM gaps
"""

DISCOVER_RECORD_SCHEMAS = f"""
WITH RECURSIVE {LANDED},
fields AS (
    SELECT dataset, run_date, feed_id, page, pos, NULL::VARCHAR AS path, item FROM landed_records
    UNION ALL
    SELECT dataset, run_date, feed_id, page, pos,
           concat_ws('.', fields.path, child.key), child.value
    FROM fields, json_each(item) child
    WHERE json_type(item) = 'OBJECT'
),
leaves AS (
    SELECT *, CASE json_type(item)
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
        WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM fields WHERE path IS NOT NULL AND json_type(item) <> 'OBJECT'
)
SELECT dataset, run_date, path, json_type, count(DISTINCT (feed_id, page, pos)) AS records,
       min(run_date) OVER (PARTITION BY dataset, path, json_type) AS first_run
FROM leaves GROUP BY dataset, run_date, path, json_type
"""

FLATTEN_FEATURE_RECORDS = """
SELECT feature_seq, run_date, id,
       properties.mag AS properties_mag, properties.place AS properties_place,
       properties.time AS properties_time, properties.updated AS properties_updated,
       properties.alert AS properties_alert, properties.tsunami AS properties_tsunami,
       properties.sig AS properties_sig, properties.type AS properties_type,
       properties.status AS properties_status, properties.net AS properties_net,
       properties.ids AS properties_ids, geometry.coordinates AS geometry_coordinates
FROM quake_features
"""
