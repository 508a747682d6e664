"""DuckDB SQL queries that define the expected output of the indicator jobs and reports."""

from stratalake.plans.sql_fragments import (
    LATEST_VALUES,
    INDICATOR_MEMBERS,
    LANDED_OBSERVATIONS,
    EMPTY_DIMENSION,
    OBSERVATIONS,
    extend_dimension_sql,
    finite,
    safe_divide,
)

# Pivots the ``labelled`` facts, resolving duplicates by the lowest ``precedence``.
_MACRO_MART = f"""
SELECT iso3_code, country_name, year,
       arg_min(value, precedence) FILTER (indicator_code = 'NY.GDP.MKTP.CD') AS gdp_usd,
       arg_min(value, precedence) FILTER (
           coalesce(indicator_code, '') NOT IN ('NY.GDP.MKTP.CD', 'SP.POP.TOTL')) AS other_metric,
       arg_min(value, precedence) FILTER (indicator_code = 'SP.POP.TOTL') AS population,
       {safe_divide("gdp_usd", "population")} AS gdp_per_capita
FROM labelled WHERE iso3_code IS NOT NULL AND country_name IS NOT NULL AND NOT isnan(value)
GROUP BY iso3_code, country_name, year
"""

INDICATOR_LAKE_END_TO_END = f"""
WITH {LANDED_OBSERVATIONS},
sent AS (
    SELECT *, struct_pack(run_date, dataset, feed_id, page, pos) AS sent_at FROM landed_observations
),
entries AS (
    SELECT item->>'$.id' AS id, struct_pack(run_date, feed_id, page, pos) AS sent_at
    FROM landed_records WHERE dataset = 'indicator_metadata'
),
countries AS ({extend_dimension_sql(
    EMPTY_DIMENSION, "SELECT country_code, sent_at FROM sent WHERE dataset = 'gdp'", "CNT-", 3
)}),
indicators AS ({extend_dimension_sql(EMPTY_DIMENSION, "SELECT id, sent_at FROM entries", "IND-", 3)}),
labelled AS (
    SELECT origin.iso3_code, origin.country_name, r.year, r.indicator_code, r.value,
           (c.member_id, i.member_id, r.sent_at) AS precedence
    FROM sent r
    JOIN countries c ON c.member = r.country_code AND c.arrival.run_date <= r.run_date
    JOIN indicators i ON i.member = r.indicator_code AND i.arrival.run_date <= r.run_date
    JOIN sent origin ON origin.sent_at = c.arrival
    WHERE r.value IS NOT NULL AND r.year IS NOT NULL
    QUALIFY r.run_date = max(r.run_date) OVER (PARTITION BY r.year)
)
{_MACRO_MART}"""

PUBLISH_MACRO_MART = f"""
WITH labelled AS (
    SELECT *, (country_id, indicator_id, fact_seq) AS precedence
    FROM stored_indicator_facts
    JOIN stored_countries USING (country_id)
    LEFT JOIN stored_indicators USING (indicator_id)
)
{_MACRO_MART}"""

LOAD_INDICATOR_DIMENSIONS = f"""
WITH {INDICATOR_MEMBERS}
SELECT 'country' AS dimension, member_id, member AS code,
       coalesce(s.country_name, o.country_name) AS name,
       coalesce(s.iso3_code, o.iso3_code) AS iso3_code,
       NULL AS description, NULL AS source_org, c.arrival IS NOT NULL AS is_new
FROM countries c
LEFT JOIN stored_countries s ON member_id = country_id
LEFT JOIN observations o ON c.arrival.seq = obs_seq
UNION ALL
SELECT 'indicator', member_id, member, coalesce(indicator_name, name), NULL,
       coalesce(description, source_note), coalesce(source_org, source_organization),
       i.arrival IS NOT NULL
FROM indicators i
LEFT JOIN stored_indicators ON member_id = indicator_id
LEFT JOIN entries ON i.arrival.seq = entry_seq
"""

LOAD_INDICATOR_FACTS = f"""
WITH {OBSERVATIONS},
loaded AS (
    SELECT country_id, indicator_id, value, year
    FROM observations
    JOIN stored_countries USING (country_code)
    JOIN stored_indicators USING (indicator_code)
    WHERE dataset IN ('gdp', 'population') AND NOT isnan(value) AND year IS NOT NULL
    QUALIFY run_date = max(run_date) OVER (PARTITION BY year)
)
SELECT * FROM loaded
UNION ALL
SELECT country_id, indicator_id, value, year
FROM stored_indicator_facts ANTI JOIN loaded USING (year)
"""

QUARANTINE_OBSERVATIONS = f"""
WITH {OBSERVATIONS},
judged AS (
    SELECT obs_seq, run_date, dataset, country_code, indicator_code, period, CASE
        WHEN value IS NULL OR isnan(value) THEN 'no_value'
        WHEN year IS NULL THEN 'bad_year'
        WHEN NOT EXISTS (
            SELECT 1 FROM observations g
            WHERE g.dataset = 'gdp' AND g.country_code = o.country_code AND g.run_date <= o.run_date
        ) THEN 'unknown_country'
        WHEN NOT EXISTS (
            SELECT 1 FROM indicator_catalog c
            WHERE c.id = o.indicator_code AND c.run_date <= o.run_date
        ) THEN 'unknown_indicator'
    END AS reason
    FROM observations o WHERE dataset IN ('gdp', 'population')
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""

MISSING_CODE_REPORT = f"""
SELECT reason, if(reason = 'unknown_country', country_code, indicator_code) AS code,
       count(*) AS records, min(run_date) AS first_run, max(run_date) AS last_run
FROM ({QUARANTINE_OBSERVATIONS}) WHERE reason LIKE 'unknown%' GROUP BY 1, 2
"""

RELEASABLE_OBSERVATIONS = f"""
WITH {OBSERVATIONS},
countries AS (
    SELECT country_code, min(run_date) AS since FROM observations WHERE dataset = 'gdp' GROUP BY 1
),
indicators AS (
    SELECT id AS indicator_code, min(run_date) AS since FROM indicator_catalog GROUP BY 1
)
SELECT obs_seq, run_date, country_code, indicator_code, year, value,
       greatest(countries.since, indicators.since) AS known_from
FROM observations JOIN countries USING (country_code) JOIN indicators USING (indicator_code)
WHERE dataset IN ('gdp', 'population') AND NOT isnan(value) AND year IS NOT NULL
  AND known_from > run_date
"""

PIVOT_CHOSEN_INDICATORS = f"""
WITH {LATEST_VALUES},
wide AS (
    SELECT country_code, year,
           max(value) FILTER (indicator_code = 'NY.GDP.MKTP.CD') AS gdp_usd,
           max(value) FILTER (indicator_code = 'SP.POP.TOTL') AS population,
           max(value) FILTER (indicator_code = 'ZQ.LIFE.YRS') AS life_years,
           max(value) FILTER (indicator_code = 'ZQ.TOWN.PCT') AS urban_pct,
           max(value) FILTER (indicator_code = 'ZQ.POWR.KWH') AS power_kwh,
           max(value) FILTER (indicator_code = 'ZQ.LAND.KM2') AS land_km2
    FROM figures GROUP BY country_code, year
)
SELECT *, {safe_divide("population", "land_km2")} AS people_per_km2 FROM wide
WHERE coalesce(gdp_usd, population, life_years, urban_pct, power_kwh, land_km2) IS NOT NULL
"""

COUNTRY_ATTRIBUTE_HISTORY = f"""
WITH {OBSERVATIONS},
sightings AS (
    SELECT *, (country_name, iso3_code) AS state
    FROM observations WHERE dataset = 'gdp' AND country_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country_code, run_date ORDER BY obs_seq) = 1
),
starts AS (
    SELECT * FROM sightings
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY country_code ORDER BY run_date)
)
SELECT country_code, (row_number() OVER runs)::INT AS version, country_name, iso3_code,
       run_date AS valid_from, lead(run_date) OVER runs AS valid_to, valid_to IS NULL AS is_current
FROM starts WINDOW runs AS (PARTITION BY country_code ORDER BY run_date)
"""

REFRESH_INDICATOR_DESCRIPTIONS = """
WITH newest AS (
    SELECT * FROM indicator_catalog
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC, entry_seq) = 1
)
SELECT indicator_id, indicator_code,
       if(id IS NULL, s.indicator_name, name) AS indicator_name,
       if(id IS NULL, s.description, source_note) AS description,
       if(id IS NULL, s.source_org, source_organization) AS source_org,
       CASE WHEN id IS NULL THEN 'not_listed'
            WHEN (s.indicator_name, s.description, s.source_org)
                 IS DISTINCT FROM (name, source_note, source_organization) THEN 'updated'
            ELSE 'unchanged' END AS action,
       run_date AS listed_on
FROM stored_indicators s LEFT JOIN newest ON id = indicator_code
"""

MACRO_PANEL_BY_VINTAGE = f"""
WITH {OBSERVATIONS}
SELECT vintage, country_code, year,
       arg_max(value, arrival) FILTER (indicator_code = 'NY.GDP.MKTP.CD') AS gdp_usd,
       arg_max(value, arrival) FILTER (indicator_code = 'SP.POP.TOTL') AS population,
       {safe_divide("gdp_usd", "population")} AS gdp_per_capita
FROM usable JOIN (SELECT DISTINCT run_date AS vintage FROM observations) ON run_date <= vintage
WHERE indicator_code IN ('NY.GDP.MKTP.CD', 'SP.POP.TOTL')
GROUP BY vintage, country_code, year
"""

INDICATOR_REVISIONS = f"""
WITH {OBSERVATIONS},
sent AS (
    SELECT country_code, indicator_code, year, run_date, arg_max(value, obs_seq) AS new_value
    FROM usable GROUP BY ALL
),
compared AS (
    SELECT * EXCLUDE (new_value), lag(run_date) OVER runs AS previous_run,
           lag(new_value) OVER runs AS old_value, new_value
    FROM sent WINDOW runs AS (PARTITION BY country_code, indicator_code, year ORDER BY run_date)
)
SELECT *, {safe_divide("new_value - old_value", "abs(old_value)")} AS relative_change
FROM compared WHERE old_value <> new_value
"""

INDICATOR_COVERAGE = f"""
WITH {LATEST_VALUES},
listed AS (
    SELECT id AS indicator_code, name, entry_seq FROM indicator_catalog WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date, entry_seq) = 1
)
SELECT indicator_code, entry_seq IS NOT NULL AS in_catalog, name AS indicator_name,
       count(value) AS figures, count(DISTINCT country_code) AS countries,
       min(year) AS first_year, max(year) AS last_year,
       count(value) / (countries * (last_year - first_year + 1)) AS fill_rate
FROM listed FULL JOIN figures USING (indicator_code) GROUP BY 1, 2, 3
"""

INDICATOR_OUTLIERS = f"""
WITH {LATEST_VALUES},
centred AS (
    SELECT country_code, indicator_code, year, value, median(value) OVER series AS series_median
    FROM figures WINDOW series AS (PARTITION BY country_code, indicator_code)
    QUALIFY count(*) OVER series >= 5
)
SELECT *, median(abs(value - series_median)) OVER (PARTITION BY country_code, indicator_code)
              AS series_mad
FROM centred QUALIFY series_mad > 0 AND abs(value - series_median) > 6 * 1.4826 * series_mad
"""

YEARLY_GROWTH_RATES = f"""
WITH {LATEST_VALUES}
SELECT f.country_code, f.indicator_code, f.year, f.value,
       {finite("f.value / one.value - 1")} AS growth_1y,
       {finite("pow(f.value / five.value, 0.2) - 1")} AS growth_5y
FROM figures f
LEFT JOIN figures one ON one.country_code = f.country_code AND one.indicator_code = f.indicator_code
    AND one.year = f.year - 1 AND one.value > 0 AND sign(f.value) = sign(one.value)
LEFT JOIN figures five ON five.country_code = f.country_code
    AND five.indicator_code = f.indicator_code
    AND five.year = f.year - 5 AND five.value > 0 AND sign(f.value) = sign(five.value)
"""

FILL_SERIES_GAPS = f"""
WITH {LATEST_VALUES},
calendar AS (
    SELECT country_code, indicator_code, unnest(range(min(year), max(year) + 1)) AS year
    FROM figures GROUP BY country_code, indicator_code
)
SELECT c.*,
       CASE WHEN a.year = c.year THEN a.value
            ELSE a.value + (b.value - a.value) * (c.year - a.year) / (b.year - a.year) END AS value,
       a.value AS carried_value, a.year < c.year AS interpolated
FROM calendar c
ASOF JOIN figures a
    ON a.country_code = c.country_code AND a.indicator_code = c.indicator_code AND c.year >= a.year
ASOF JOIN figures b
    ON b.country_code = c.country_code AND b.indicator_code = c.indicator_code AND c.year <= b.year
"""

PER_CAPITA_RANKINGS = f"""
WITH {LATEST_VALUES},
ranked AS (
    SELECT country_code, year, gdp_per_capita,
           rank() OVER (PARTITION BY year ORDER BY gdp_per_capita DESC) AS standing,
           (5 * (standing - 1) // count(*) OVER (PARTITION BY year) + 1)::INT AS quintile
    FROM panel WHERE gdp_usd > 0 AND population > 0 AND gdp_per_capita IS NOT NULL
)
SELECT a.*, b.standing - a.standing AS places_gained
FROM ranked a LEFT JOIN ranked b ON a.country_code = b.country_code AND b.year = a.year - 1
"""

WORLD_INEQUALITY_BY_YEAR = f"""
WITH {LATEST_VALUES},
shares AS (
    SELECT year, gdp_usd, population, gdp_usd / population AS x,
           population / sum(population) OVER (PARTITION BY year) AS w
    FROM panel WHERE gdp_usd > 0 AND population > 0
),
spreads AS (
    SELECT year, sum(a.w * b.w * abs(a.x - b.x)) AS spread
    FROM shares a JOIN shares b USING (year) GROUP BY year
)
SELECT year, count(*) AS countries, sum(gdp_usd) AS gdp_usd, sum(population) AS population,
       sum(gdp_usd) / sum(population) AS gdp_per_capita, spread / (2 * gdp_per_capita) AS gini
FROM shares JOIN spreads USING (year) GROUP BY year, spread
"""

INDICATOR_CORRELATIONS = f"""
WITH {LATEST_VALUES},
shared AS (
    SELECT a.indicator_code AS code_a, b.indicator_code AS code_b, a.value AS x, b.value AS y
    FROM figures a JOIN figures b USING (country_code, year) WHERE code_a < code_b
),
ranked AS (
    SELECT *,
           (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
    FROM shared
    WINDOW by_x AS (PARTITION BY code_a, code_b ORDER BY x),
           by_y AS (PARTITION BY code_a, code_b ORDER BY y)
)
SELECT code_a, code_b, count(*) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN pearson IS NOT NULL THEN corr(rank_x, rank_y) END AS spearman
FROM ranked GROUP BY code_a, code_b HAVING count(*) >= 10
"""
