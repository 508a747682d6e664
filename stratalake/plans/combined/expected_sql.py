"""DuckDB reference queries that define the expected results of the combined reports."""

from stratalake.plans.sql_fragments import (
    EVENTS,
    FEATURES,
    LATEST_VALUES,
    OBSERVATIONS,
    strip,
)

_COUNTRY_NAMES = """
country_names AS (
    SELECT country_code, arg_min(country_name, arrival) AS country_name
    FROM observations WHERE country_code IS NOT NULL AND country_name IS NOT NULL
    GROUP BY country_code
)"""


def _normalize_name(name: str) -> str:
    return f"regexp_replace(lower({strip(f'nfc_normalize({name})')}), ' region$', '')"


# DuckDB's levenshtein counts bytes, up to four per code point, so it is only used as a prefilter.
MATCH_REGIONS_TO_COUNTRIES = f"""
WITH {FEATURES}, {OBSERVATIONS}, {_COUNTRY_NAMES},
regions AS (SELECT DISTINCT region, {_normalize_name("region")} AS a FROM features WHERE region <> ''),
countries AS (
    SELECT *, {_normalize_name("string_split(country_name, ',')[1]")} AS b FROM country_names
),
near AS MATERIALIZED (SELECT * FROM regions JOIN countries ON levenshtein(a, b) <= 4),
matches AS (
    SELECT region, country_code, country_name, (a <> b)::INT AS edits
    FROM near, unnest(range(length(a) + 1)) positions(i)
    WHERE left(a, i) = left(b, i)
      AND (a[i + 2:] = b[i + 2:] OR a[i + 1:] = b[i + 2:] OR a[i + 2:] = b[i + 1:])
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY edits, country_code) = 1
)
SELECT region, country_code, country_name, edits FROM regions LEFT JOIN matches USING (region)
"""

COUNTRY_QUAKE_EXPOSURE = f"""
WITH {EVENTS}, {LATEST_VALUES}, {_COUNTRY_NAMES},
latest AS (
    SELECT * FROM panel WHERE population > 0
    QUALIFY year = max(year) OVER (PARTITION BY country_code)
),
exposed AS (
    SELECT country_code, country_name, year, population, gdp_per_capita,
           (SELECT count(*) FROM newest WHERE magnitude >= 5 AND region = country_name)
               AS strong_events
    FROM latest LEFT JOIN country_names USING (country_code)
)
SELECT *, 1000000 * strong_events / population AS events_per_million FROM exposed
"""

EVENTS_WITH_KNOWN_POPULATION = f"""
WITH {FEATURES}, {OBSERVATIONS},
firsts AS (
    SELECT event_id, run_date AS first_run, region FROM features WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1
),
candidates AS (
    SELECT * FROM observations
    WHERE indicator_code = 'SP.POP.TOTL' AND isfinite(value) AND year IS NOT NULL
)
SELECT firsts.*, country_code, year AS population_year, value AS population
FROM firsts LEFT JOIN candidates ON region = country_name AND run_date <= first_run
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY year DESC, arrival DESC) = 1
"""
