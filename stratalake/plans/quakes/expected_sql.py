"""DuckDB reference queries that define the expected output of the event jobs and reports."""

from stratalake.plans.sql_fragments import (
    EVENTS,
    FEATURES,
    LANDED_FEATURES,
    QUAKE_MEMBERS,
    SEPARATOR_PATTERN,
    WHITESPACE_PATTERN,
    distance_km,
    finite,
    not_nan,
    region,
    strip,
)

_LABELLED_FACTS = """
labelled AS (
    SELECT f.*, place, country, alert, event_type AS type
    FROM stored_quake_facts f
    LEFT JOIN stored_places USING (place_id)
    LEFT JOIN stored_alerts USING (alert_id)
    LEFT JOIN stored_types USING (type_id)
)"""

_SNAPSHOTS = f"""{FEATURES},
snapshots AS (
    SELECT * FROM features WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, event_id ORDER BY feature_seq DESC) = 1
)"""

QUAKE_LAKE_END_TO_END = f"""
WITH {LANDED_FEATURES},
facts AS (
    SELECT * FROM landed_features QUALIFY run_date = max(run_date) OVER (PARTITION BY time::DATE)
)
SELECT magnitude, time, updated, tsunami, sig, longitude, latitude, depth, place,
       coalesce(alert, 'unknown') AS alert, type
FROM facts WHERE time BETWEEN '2024-01-11 12:00:00' AND '2024-02-10 12:00:00'
"""

_COMPARED_COLUMNS = "magnitude, time, updated, tsunami, sig, longitude, latitude, depth, place, alert, type"

RECONCILE_QUAKE_LAYERS = f"""
WITH {LANDED_FEATURES},
last_runs AS (
    SELECT * REPLACE (coalesce(alert, 'unknown') AS alert) FROM landed_features
    WHERE time IS NOT NULL QUALIFY run_date = max(run_date) OVER (PARTITION BY time::DATE)
),
due AS (SELECT {_COMPARED_COLUMNS} FROM last_runs),
due_mart AS (FROM due WHERE time BETWEEN '2024-01-11 12:00:00' AND '2024-02-10 12:00:00'),
held AS (SELECT {_COMPARED_COLUMNS} FROM live_quake_facts),
held_mart AS (SELECT {_COMPARED_COLUMNS} FROM live_quake_mart),
tallied AS (
    SELECT time, run_date, 0 AS tally FROM last_runs
    UNION ALL SELECT time, NULL, 1 FROM due_mart
    UNION ALL SELECT time, NULL, 2 FROM held
    UNION ALL SELECT time, NULL, 3 FROM held_mart
    UNION ALL SELECT time, NULL, 4 FROM (FROM due EXCEPT ALL FROM held)
    UNION ALL SELECT time, NULL, 5 FROM (FROM held EXCEPT ALL FROM due)
    UNION ALL SELECT time, NULL, 6 FROM (FROM due_mart EXCEPT ALL FROM held_mart)
    UNION ALL SELECT time, NULL, 7 FROM (FROM held_mart EXCEPT ALL FROM due_mart)
)
SELECT time::DATE AS dt, max(run_date) AS run_date,
       count(*) FILTER (tally = 0) AS expected_facts,
       count(*) FILTER (tally = 1) AS expected_in_mart,
       count(*) FILTER (tally = 2) AS facts, count(*) FILTER (tally = 3) AS in_mart,
       count(*) FILTER (tally = 4) AS missing_facts, count(*) FILTER (tally = 5) AS extra_facts,
       count(*) FILTER (tally = 6) AS missing_in_mart, count(*) FILTER (tally = 7) AS extra_in_mart,
       max(tally) < 4 AS in_balance
FROM tallied GROUP BY 1
"""

LOAD_QUAKE_DIMENSIONS = f"""
WITH {QUAKE_MEMBERS}
SELECT 'place' AS dimension, member_id, member,
       CASE WHEN arrival IS NULL THEN country ELSE {region("member", SEPARATOR_PATTERN)} END AS country,
       arrival IS NOT NULL AS is_new
FROM places LEFT JOIN stored_places ON member_id = place_id
UNION ALL SELECT 'alert', member_id, member, NULL, arrival IS NOT NULL FROM alerts
UNION ALL SELECT 'type', member_id, member, NULL, arrival IS NOT NULL FROM types
"""

LOAD_QUAKE_FACTS = f"""
WITH {FEATURES}
SELECT {not_nan("raw_magnitude")} AS magnitude, time, updated, tsunami, sig,
       {not_nan("coordinates[1]")} AS longitude, {not_nan("coordinates[2]")} AS latitude,
       {not_nan("coordinates[3]")} AS depth, place_id, alert_id, type_id, dt
FROM features
LEFT JOIN stored_places USING (place)
LEFT JOIN stored_alerts USING (alert)
LEFT JOIN stored_types ON type = event_type
WHERE dt IS NOT NULL
QUALIFY run_date = max(run_date) OVER (PARTITION BY dt)
UNION ALL BY NAME
SELECT * FROM stored_quake_facts ANTI JOIN features USING (dt)
"""

PUBLISH_QUAKE_MART = f"""
WITH {_LABELLED_FACTS}
SELECT magnitude, time, updated, tsunami, sig, longitude, latitude, depth, place, alert, type
FROM labelled WHERE time BETWEEN '2023-07-16 12:00:00' AND '2023-08-15 12:00:00'
"""

SLIDE_QUAKE_MART_WINDOW = f"""
WITH {_LABELLED_FACTS}
SELECT CASE WHEN time < '2023-07-16 12:00:00' THEN 'left'
            WHEN time > '2023-08-08 12:00:00' THEN 'entered' ELSE 'kept' END AS change,
       time, magnitude, place, alert, type
FROM labelled WHERE time BETWEEN '2023-07-09 12:00:00' AND '2023-08-15 12:00:00'
"""

CLEAN_STRONG_EARTHQUAKES = f"""
WITH {FEATURES}
SELECT feature_seq, magnitude, time, updated, tsunami, sig, longitude, latitude, depth, place,
       alert, dt
FROM features WHERE type = 'earthquake' AND magnitude >= 5 AND time IS NOT NULL
"""

UPSERT_CURRENT_EVENTS = f"""
WITH {EVENTS}
SELECT event_id, magnitude, time, updated, tsunami, sig, longitude, latitude, depth, place, alert,
       type, first_run, last_run
FROM newest JOIN (
    SELECT event_id, min(run_date) AS first_run, max(run_date) AS last_run
    FROM features GROUP BY ALL
) USING (event_id)
"""

SNAPSHOT_CHANGE_FEED = f"""
WITH {_SNAPSHOTS},
steps AS (
    SELECT run_date AS this_run, lag(run_date) OVER (ORDER BY run_date) AS last_run
    FROM features GROUP BY run_date QUALIFY last_run IS NOT NULL
),
earlier AS (SELECT * FROM steps JOIN snapshots ON run_date = last_run),
later AS (SELECT * FROM steps JOIN snapshots ON run_date = this_run)
SELECT this_run AS run_date, event_id,
       CASE WHEN a.run_date IS NULL THEN 'added'
            WHEN b.run_date IS NULL AND a.dt >= this_run - 29 THEN 'withdrawn'
            WHEN b.run_date IS NULL THEN 'expired'
            WHEN (a.magnitude, a.place, a.time, a.reported_alert, a.type) IS DISTINCT FROM
                 (b.magnitude, b.place, b.time, b.reported_alert, b.type) THEN 'changed'
       END AS change,
       a.magnitude AS old_magnitude, b.magnitude AS new_magnitude
FROM earlier a FULL JOIN later b USING (this_run, event_id)
WHERE change IS NOT NULL
"""

EVENT_REVISION_HISTORY = f"""
WITH {_SNAPSHOTS},
states AS (SELECT *, (magnitude, place, reported_alert, type) AS state FROM snapshots),
starts AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY event_id ORDER BY run_date)
)
SELECT event_id, (row_number() OVER runs)::INT AS revision, magnitude, place,
       reported_alert AS alert, type, run_date AS valid_from, lead(run_date) OVER runs AS valid_to
FROM starts WINDOW runs AS (PARTITION BY event_id ORDER BY run_date)
"""

FEATURE_QUALITY_REPORT = f"""
WITH {FEATURES},
flags AS (
    SELECT run_date,
           event_id IS NULL AS no_id,
           event_id IS NOT NULL
               AND feature_seq > min(feature_seq) OVER (PARTITION BY run_date, event_id)
               AS repeated_id,
           time IS NULL AS no_time,
           magnitude IS NULL AS no_magnitude,
           coalesce({strip("place")}, '') = '' AS no_place,
           NOT coalesce(abs(longitude) <= 180 AND abs(latitude) <= 90, false) AS bad_location,
           depth IS NULL AS no_depth,
           coalesce(reported_alert NOT IN ('green', 'yellow', 'orange', 'red'), false) AS odd_alert
    FROM features
)
SELECT run_date, rule, count(*) AS checked, count(*) FILTER (fails) AS failed,
       failed / checked AS failed_share
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (run_date)) INTO NAME rule VALUE fails)
GROUP BY run_date, rule
"""

DAY_OVERWRITE_LOSSES = f"""
WITH {FEATURES},
timed AS (
    SELECT *, max(run_date) OVER (PARTITION BY dt) AS winning_run FROM features WHERE dt IS NOT NULL
),
kept AS (SELECT DISTINCT event_id, true AS is_kept FROM timed WHERE run_date = winning_run)
SELECT dt, winning_run, count(DISTINCT run_date) AS snapshots,
       count(*) FILTER (run_date = winning_run) AS kept_rows,
       count(DISTINCT event_id) AS events_seen,
       count(DISTINCT event_id) FILTER (is_kept IS NULL) AS events_lost
FROM timed LEFT JOIN kept USING (event_id) GROUP BY dt, winning_run
"""

REPORTING_DELAY_BY_NETWORK = f"""
WITH {FEATURES},
firsts AS (
    SELECT net, (updated_ms - time_ms) / 60000 AS delay,
           abs(magnitude - first_value(magnitude) OVER (
               PARTITION BY event_id ORDER BY updated DESC, feature_seq DESC)) AS revision
    FROM features WHERE event_id IS NOT NULL AND time IS NOT NULL AND updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated, feature_seq) = 1
)
SELECT net, count(*) AS events,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_delay,
       count(*) FILTER (revision > 0) AS revised_events, avg(revision) AS mean_abs_revision
FROM firsts GROUP BY net
"""

REGIONAL_SUMMARY = f"""
WITH {_LABELLED_FACTS}
SELECT country, count(*) AS events, avg({finite("magnitude")}) AS mean_magnitude,
       max({finite("magnitude")}) AS max_magnitude
FROM labelled GROUP BY country
"""

DASHBOARD_CATEGORY_SHARES = f"""
WITH {_LABELLED_FACTS},
slices AS (
    SELECT 'alert' AS chart, alert AS category FROM labelled
    UNION ALL SELECT 'type', type FROM labelled
    UNION ALL SELECT 'magnitude', CASE
        WHEN NOT isfinite(magnitude) THEN NULL WHEN magnitude >= 7 THEN '7+'
        WHEN magnitude >= 6 THEN '6-7' WHEN magnitude >= 5 THEN '5-6' WHEN magnitude < 5 THEN '<5'
    END FROM labelled
)
SELECT chart, coalesce(category, 'unknown') AS category, count(*) AS events,
       count(*) / (SELECT count(*) FROM stored_quake_facts) AS share
FROM slices GROUP BY 1, 2
"""

ACTIVITY_CUBE = f"""
WITH {EVENTS}
SELECT grouping(region, month, alert)::INT AS rolled_up, region, month, alert, count(*) AS events,
       count(*) FILTER (tsunami = 1) AS tsunami_events, count(DISTINCT place) AS places,
       avg(magnitude) AS mean_magnitude, max(magnitude) AS max_magnitude
FROM (SELECT *, date_trunc('month', dt)::DATE AS month FROM newest WHERE dt IS NOT NULL)
GROUP BY CUBE (region, month, alert) HAVING count(*) > 0
"""

EPICENTRE_GRID = f"""
WITH {EVENTS}
SELECT cell_degrees,
       floor(if(longitude = 180, -180, longitude) / cell_degrees)::INT AS cell_x,
       floor(latitude / cell_degrees)::INT AS cell_y,
       count(*) AS events, max(magnitude) AS max_magnitude, median(depth) AS median_depth
FROM located, unnest([4, 1, 0.25]::DOUBLE[]) sizes(cell_degrees) GROUP BY 1, 2, 3
"""

REGIONAL_ACTIVITY_TREND = f"""
WITH {EVENTS},
days AS (
    SELECT region, dt, count(*) AS events, max(magnitude) AS max_magnitude
    FROM newest WHERE region IS NOT NULL AND dt IS NOT NULL GROUP BY region, dt
),
trend AS (
    SELECT *, (
        SELECT coalesce(sum(events), 0)::BIGINT FROM days b
        WHERE b.region = a.region AND b.dt BETWEEN a.dt - 30 AND a.dt - 1
    ) AS prior_events
    FROM days a
)
SELECT *, events >= 5 AND 10 * events > prior_events AS surge FROM trend
"""

STRONGEST_EVENTS_PER_REGION = f"""
WITH {EVENTS}
SELECT region, date_trunc('month', dt)::DATE AS month,
       (row_number() OVER (
           PARTITION BY region, month ORDER BY magnitude DESC, time, event_id))::INT AS standing,
       event_id, magnitude, time, place
FROM newest WHERE time IS NOT NULL AND place IS NOT NULL AND magnitude IS NOT NULL
QUALIFY standing <= 3
"""

MAGNITUDE_FREQUENCY_BY_REGION = f"""
WITH {EVENTS},
banded AS (
    SELECT region, magnitude, floor(2 * magnitude) / 2 AS band
    FROM newest WHERE region IS NOT NULL AND magnitude >= 5
)
SELECT region, band, count(*) OVER (PARTITION BY region, band) AS events,
       count(*) OVER (PARTITION BY region ORDER BY band DESC) AS events_at_or_above,
       CASE WHEN count(*) OVER (PARTITION BY region) >= 10
            THEN log10(exp(1)) / (avg(magnitude) OVER (PARTITION BY region) - 4.95) END AS b_value
FROM banded QUALIFY row_number() OVER (PARTITION BY region, band) = 1
"""

CUMULATIVE_ENERGY_RELEASE = f"""
WITH {EVENTS}
SELECT event_id, region, time, time_ms - lag(time_ms) OVER in_time AS quiet_ms,
       pow(10, 1.5 * magnitude + 4.8) AS energy_joules,
       sum(energy_joules) OVER in_time AS cumulative_joules
FROM newest WHERE time IS NOT NULL AND region IS NOT NULL AND magnitude BETWEEN -5 AND 10
WINDOW in_time AS (PARTITION BY region ORDER BY time, event_id)
"""

PARSE_PLACE_DESCRIPTIONS = f"""
WITH {FEATURES},
heads AS (
    SELECT place, region, count(*) AS features,
           CASE WHEN contains(place, ',') THEN {strip("string_split(place, ',')[1]")} END AS head
    FROM features WHERE place IS NOT NULL GROUP BY place, region
),
parts AS (
    SELECT *, regexp_extract(
        head, '(?s)^([0-9]{{1,9}}) ?km ([NESW]{{1,3}}) of (.+)$', ['km', 'bearing', 'rest']) AS part
    FROM heads
)
SELECT place, nullif(part.km, '')::INT AS distance_km, nullif(part.bearing, '') AS bearing,
       CASE WHEN part.km <> '' THEN {strip("part.rest")} ELSE head END AS locality, region, features
FROM parts
"""

MERGE_PLACE_SPELLINGS = f"""
WITH members AS (
    SELECT place_id,
           lower({strip(f"regexp_replace(nfc_normalize(place), '{WHITESPACE_PATTERN}+', ' ', 'g')")})
               AS spelling,
           (SELECT count(*) FROM stored_quake_facts f WHERE f.place_id = p.place_id) AS facts
    FROM stored_places p
)
SELECT place_id, arg_min(place_id, place_id[5:]::BIGINT) OVER alike AS survivor_id,
       count(*) OVER alike AS group_size, facts, (sum(facts) OVER alike)::BIGINT AS group_facts
FROM members WINDOW alike AS (PARTITION BY spelling)
"""

AFTERSHOCK_COUNTS = f"""
WITH {EVENTS},
shocks AS (SELECT * FROM located WHERE magnitude >= 6 AND time IS NOT NULL),
pairs AS (
    SELECT s.event_id, e.magnitude AS follower, e.time_ms - s.time_ms AS delay
    FROM shocks s JOIN located e ON e.time_ms > s.time_ms AND e.time_ms <= s.time_ms + 7 * 86400000
    WHERE {distance_km("s", "e")} <= 100
)
SELECT event_id, magnitude, count(delay) AS aftershocks, max(follower) AS max_aftershock,
       min(delay) AS first_after_ms
FROM shocks LEFT JOIN pairs USING (event_id) GROUP BY event_id, magnitude
"""

CROSS_NETWORK_DUPLICATES = f"""
WITH {EVENTS}
SELECT a.event_id AS id_a, b.event_id AS id_b, abs(a.time_ms - b.time_ms) AS gap_ms,
       {distance_km("a", "b")} AS distance_km
FROM located a JOIN located b ON b.time_ms BETWEEN a.time_ms - 16000 AND a.time_ms + 16000
WHERE a.event_id = least(a.event_id, b.event_id) AND a.net <> b.net AND distance_km <= 100
"""

# The widest window, 167 km, spans less than two degrees of latitude.
DECLUSTER_EVENTS = f"""
WITH {EVENTS},
used AS (SELECT * FROM located WHERE time IS NOT NULL AND magnitude BETWEEN -5 AND 10),
shocks AS (
    SELECT *, floor(latitude / 2) + unnest([-1, 0, 1]) AS belt FROM used WHERE magnitude >= 5
)
SELECT event_id, magnitude, time, event_id IN (
    SELECT e.event_id FROM used e JOIN shocks s ON floor(e.latitude / 2) = belt
    WHERE s.magnitude > e.magnitude AND s.time < e.time
      AND (e.time_ms - s.time_ms) / 86400000 <= pow(10, 0.5409 * s.magnitude - 0.547)
      AND {distance_km("s", "e")} <= pow(10, 0.1238 * s.magnitude + 0.983)
) AS dependent
FROM used
"""

AFTERSHOCK_FAMILY_TREES = f"""
WITH RECURSIVE {EVENTS},
shocks AS (
    SELECT *, floor(latitude) + unnest([-1, 0, 1]) AS belt FROM located WHERE magnitude >= 5
),
parents AS MATERIALIZED (
    SELECT e.event_id, s.event_id AS parent_id
    FROM located e JOIN shocks s ON floor(e.latitude) = belt
    WHERE e.time_ms - s.time_ms BETWEEN 1 AND 3 * 86400000 AND {distance_km("s", "e")} <= 50
    QUALIFY row_number() OVER (
        PARTITION BY e.event_id ORDER BY s.magnitude DESC, s.time DESC, s.event_id) = 1
),
lineage AS (
    SELECT event_id, NULL::VARCHAR AS parent_id, event_id AS root_id, 0 AS generation
    FROM located ANTI JOIN parents USING (event_id) WHERE time IS NOT NULL
    UNION ALL
    SELECT child.event_id, child.parent_id, root_id, generation + 1
    FROM parents child JOIN lineage ON child.parent_id = lineage.event_id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS family_size FROM lineage
"""

LINK_EVENT_ALIASES = """
WITH RECURSIVE mentions AS (
    SELECT feature_seq, id, alias
    FROM quake_features, unnest(list_append(string_split(properties.ids, ','), id)) names(alias)
    WHERE alias <> ''
),
links AS MATERIALIZED (
    SELECT DISTINCT a.alias, b.alias AS other FROM mentions a JOIN mentions b USING (feature_seq)
),
reached AS (
    SELECT alias, alias AS origin FROM links GROUP BY alias HAVING alias = min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (alias)
)
SELECT alias, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size,
       alias IN (SELECT id FROM quake_features WHERE id IS NOT NULL) AS reported
FROM reached GROUP BY alias
"""

SEISMIC_ZONES = f"""
WITH RECURSIVE {EVENTS},
cells AS MATERIALIZED (
    SELECT {{'y': floor(4 * latitude)::INT,
             'x': floor(4 * if(longitude = 180, -180, longitude))::INT}} AS cell,
           count(*) AS events
    FROM located GROUP BY 1 HAVING count(*) >= 3
),
links AS MATERIALIZED (
    SELECT a.cell, b.cell AS other
    FROM cells a JOIN cells b ON b.cell.y BETWEEN a.cell.y - 1 AND a.cell.y + 1
    WHERE abs(a.cell.x - b.cell.x) IN (0, 1, 1439)
),
reached AS (
    SELECT cell, cell AS origin FROM links GROUP BY cell HAVING cell = min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (cell)
),
zoned AS (SELECT cell, min(origin) AS corner FROM reached GROUP BY cell)
SELECT cell.x AS cell_x, cell.y AS cell_y, events, corner.x AS zone_x, corner.y AS zone_y,
       count(*) OVER (PARTITION BY corner) AS zone_cells,
       (sum(events) OVER (PARTITION BY corner))::BIGINT AS zone_events
FROM cells JOIN zoned USING (cell)
"""
