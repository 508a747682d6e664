"""Synthetic input tables made up mostly of edge cases.

Values are sampled from short lists so that ties, boundary values and hot keys are common: nulls at
every nesting level, NaN and infinity, the poles and longitude 180, timestamps on day and window
boundaries, unusual Unicode, and malformed JSON. Sequence numbers are not ordered by run date.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from stratalake.functions.times import DAY_MS, HOUR_MS
from stratalake.plans.indicators.figures import GDP, POPULATION
from stratalake.sources.inputs import INPUT_TABLES
from tests.builders import (
    make_arrow_table,
    make_response_body,
    iso_to_epoch_ms,
    response,
)

USER_EVENT_COLUMNS = {
    "event_id": "bigint",
    "ts": "timestamp_ntz",
    "user_id": "bigint",
    "value": "double",
}

RUN_DATES = [
    date(2023, 9, 4),
    date(2024, 1, 19),
    date(2024, 1, 20),
    date(2024, 2, 9),
    date(2024, 2, 10),
]
NON_FINITE = [math.nan, math.inf, -math.inf]
BASE_TIMESTAMPS = [
    "1900-01-01",
    "1970-01-01",
    "2023-08-15",
    "2023-12-22",
    "2024-01-11",
    "2024-01-11T12:00",
    "2024-02-03T12:00",
    "2024-02-10T12:00",
]
OFFSETS_MS = [
    0,
    0,
    1,
    -1,
    16_000,
    16_001,
    6 * HOUR_MS,
    6 * HOUR_MS + 1,
    DAY_MS,
    3 * DAY_MS,
]
COORDINATES = [(10, 20)] * 3 + [(180, -5), (-180, -5), (0, 0), (33, 90), (-140, 89.75)]
PLACES = [
    *["12 km NNE of Town, Avalon"] * 6,
    "12 KM NNE OF TOWN,  AVALON ",
    "3km S of \tBay\N{NO-BREAK SPACE}, North, Avalon region",
    "1234567890 km N of Far, Avalonn",
    "7 km NNEW of Odd, Valon",
    "5 km W of Two\nLines,\N{IDEOGRAPHIC SPACE}Lyonesse\x85",
    "\N{ARABIC-INDIC DIGIT FIVE} km E of Port, Per\N{LATIN SMALL LETTER U WITH ACUTE}",
    "Port, Peru\N{COMBINING ACUTE ACCENT}",
    "Port, Per\N{LATIN SMALL LETTER U WITH ACUTE}",
    "Per\N{VOLCANO}",
    "Nowhere,",
    "Ridge",
    "",
    " \t",
    None,
]
ALERTS = ["green", "yellow", "orange", "red", "unknown", "GREEN", "", None, None]
EVENT_TYPES = [
    "earthquake",
    "earthquake",
    "earthquake ",
    "Earthquake",
    "quarry blast",
    "",
    None,
]
COUNTRIES = {
    "AV": "Avalon",
    "A2": "Avalon",
    "LY": "Lyonesse, Rep.",
    "PE": "Per\N{LATIN SMALL LETTER U WITH ACUTE}",
    "NA": "",
    "": "Ridge",
    "ZZ": None,
    None: "Valon",
}
INDICATOR_CODES = [
    *[GDP, POPULATION] * 4,
    "ZQ.LIFE.YRS",
    "ZQ.LAND.KM2",
    "sp.pop.totl",
    "",
    "X`1",
    None,
]
PERIODS = [
    *map(str, range(2010, 2024)),
    "2001",
    "0007",
    "2020Q1",
    "2020\n",
    " 2020",
    "",
    None,
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>",
    '{"features": [{}]} trailing',
    "[{}, []]]",
    '[{"page": 1}, [{"id"',
    "{'features': []}",
    "null",
    "7",
    "{}",
    "[]",
    '{"features": {"id": "x"}}',
    '{"features": "[{}]"}',
    '{"features": [{}]}',
    '[{"pages": 3}, {"id": "x"}]',
    '[{"pages": 3}, "[{}]"]',
    '[{"pages": 0, "total": 0}, []]',
    "[null, [{}], 1]",
]


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every input table, empty unless ``tables`` has rows for it."""
    for name, columns in {**INPUT_TABLES, "events": USER_EVENT_COLUMNS}.items():
        schema = {
            column: dtype for column, dtype in columns.items() if column != "first_run"
        }
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class EdgeCaseGenerator:
    """Generates rows for all input tables from a single seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list]:
        def make_dimension(prefix: str, keys, *attribute_fns) -> list[tuple]:
            natural_keys = [key for key in dict.fromkeys(keys) if key is not None][
                ::-1
            ][1:]
            return [
                (
                    f"{prefix}{suffix}",
                    key,
                    *(attribute_fn(key) for attribute_fn in attribute_fns),
                )
                for suffix, key in zip(
                    ("0001", "99", "10000", *range(101, 200)), natural_keys
                )
            ]

        return {
            "feed_responses": self.numbered("response_id", self.response, 260),
            "quake_features": self.numbered(
                "feature_seq", lambda: self.feature(NON_FINITE), 1500
            ),
            "indicator_observations": self.numbered(
                "obs_seq", lambda: self.observation(NON_FINITE), 2500
            ),
            "indicator_catalog": self.numbered("entry_seq", self.entry, 12),
            "stored_places": make_dimension("PLC-", PLACES, lambda place: place[-3:]),
            "stored_alerts": make_dimension("ALT-", ALERTS[1:]),
            "stored_types": [],
            "stored_countries": make_dimension(
                "CNT-", COUNTRIES, COUNTRIES.get, lambda code: code[:1] or None
            ),
            "stored_indicators": make_dimension(
                "IND-", INDICATOR_CODES, self.text, self.text, self.text
            ),
            "stored_quake_facts": [self.quake_fact() for _ in range(150)] * 2,
            "stored_indicator_facts": self.numbered(
                "fact_seq", self.indicator_fact, 300
            ),
            "events": [self.user_event() for _ in range(200)],
            "live_quake_facts": [self.quake_fact() for _ in range(20)] * 2,
            "live_quake_mart": [self.quake_fact() for _ in range(20)],
        }

    def numbered(self, seq_col: str, make_row, num_rows: int) -> list[dict]:
        return [
            {seq_col: seq, **make_row()}
            for seq in self.random.sample(range(-99, 10**12), num_rows)
        ]

    def mostly(self, value, *rare_values):
        return value if self.random.random() < 0.9 else self.pick([None, *rare_values])

    def text(self, _=None) -> str | None:
        return self.pick(["A", "A", 'a "quoted"\r\nline', "", None])

    def feature(self, special_floats: list[float]) -> dict:
        def make_event_id() -> str:
            prefix = self.pick(["a", "B", "\N{VOLCANO}", "\N{FULLWIDTH TILDE}"])
            return f"{prefix}{self.pick(range(150))}"

        longitude, latitude = self.pick(COORDINATES)
        coordinates = [
            self.mostly(
                longitude + self.pick([0, 0, 0.25, -0.25, 0.6]), 200.0, *special_floats
            ),
            self.mostly(
                latitude + self.pick([0, 0, 0.25, -0.25, -0.9]), *special_floats
            ),
            self.mostly(
                self.pick([0.0, -0.0, 10.0, 10.0, 33.3, 600.0]), *special_floats
            ),
            1.0,
        ]
        properties = {
            "mag": self.mostly(
                self.pick([-5.0, 2.5, 4.99, 5.0, 5.5, 6.0, 7.0]),
                10.0,
                11.0,
                *special_floats,
            ),
            "place": self.pick(PLACES),
            "time": self.mostly(
                max(
                    iso_to_epoch_ms(self.pick(BASE_TIMESTAMPS)) + self.pick(OFFSETS_MS),
                    iso_to_epoch_ms(BASE_TIMESTAMPS[0]),
                )
            ),
            "updated": self.mostly(
                iso_to_epoch_ms(self.pick(BASE_TIMESTAMPS[-3:])), -1
            ),
            "alert": self.pick(ALERTS),
            "tsunami": self.pick([0, 1, None]),
            "sig": self.mostly(400),
            "type": self.pick(EVENT_TYPES),
            "net": self.pick(["aa", "aa", "AA", "bb", "", None]),
            "ids": self.mostly(
                self.pick(
                    [",", "", ",,", ",hub,"] * 2
                    + [f",{make_event_id()}, {make_event_id()},"]
                )
            ),
        }
        return {
            "run_date": self.pick(RUN_DATES),
            "id": self.mostly(self.pick([make_event_id(), make_event_id(), "hot"]), ""),
            "properties": self.mostly(properties, properties, {}),
            "geometry": self.mostly(
                {"coordinates": self.mostly(coordinates, [], coordinates[:2])}
            ),
        }

    def observation(self, special_floats: list[float]) -> dict:
        code = self.pick(INDICATOR_CODES)
        country = self.pick([*COUNTRIES, "AV", "AV"])
        dataset = {GDP: "gdp", POPULATION: "population"}.get(code, "other")
        value = self.pick([100.0, 100.0, 101.0, 104.0, 98.5, 90.0, 110.0])
        return {
            "run_date": self.pick(RUN_DATES),
            "dataset": self.pick([dataset] * 6 + ["gdp", "population"]),
            "indicator": self.mostly(
                {"id": code}, {"id": f"RARE.{self.pick(range(5))}"}
            ),
            "country": self.mostly(
                {"id": country, "value": self.mostly(COUNTRIES[country], "New")}
            ),
            "countryiso3code": self.mostly("ISO", ""),
            "date": self.pick(PERIODS),
            "value": (
                5.0
                if code == "X`1"
                else self.mostly(value, 0.0, -3.0, 1e5, *special_floats)
            ),
        }

    def entry(self) -> dict:
        text_fields = {
            column: self.text()
            for column in ("name", "source_note", "source_organization")
        }
        return {
            "run_date": self.pick([*RUN_DATES, date(2024, 3, 1)]),
            "id": self.pick(INDICATOR_CODES),
            **text_fields,
        }

    def record(self, dataset: str) -> dict:
        extra = self.pick(
            [1, "x", None, [], {}, True, {"b": {"c": [1], "C": None}}, {"b.c": 1.5}]
        )
        if dataset == "indicator_metadata":
            return {
                "id": self.pick(INDICATOR_CODES),
                "name": self.text(),
                "sourceNote": self.text(),
                "ID": 1,
            }
        if dataset != "earthquake":
            return {**self.observation([]), "extra": extra, "Value": "other case"}
        record = {**self.feature([]), "extra": extra, "": {"": 0}}
        if self.random.random() < 0.2:
            record["geometry"] = {
                "coordinates": self.pick(["[1, 2]", 5, {"0": 1}, [[1, 2], [3]]])
            }
        return record

    def response(self) -> dict:
        dataset = self.pick(
            ["earthquake", "earthquake", "gdp", "population", "indicator_metadata"]
        )
        records = [self.record(dataset) for _ in range(self.pick([0, 1, 2, 12]))]
        header = self.mostly(
            {"pages": self.pick([1, 2, 3, None]), "total": self.pick([1, 2, 12])}
        )
        json_options = {
            "indent": self.pick([None, 1]),
            "ensure_ascii": self.pick([True, False]),
        }
        body = make_response_body(dataset, records, header, **json_options)
        return response(
            dataset,
            self.pick([body, body, f" {body}\r\n", self.pick(MALFORMED_BODIES)]),
            self.pick(RUN_DATES),
            page=self.pick([1, 1, 2, 10]),
            status=self.mostly(200, 500),
            hour=self.pick([0, 1]),
            feed_id=self.pick([2, 10]),
        )

    def stored_id(self, prefix: str) -> str:
        return f"{prefix}{self.pick(['0001', '99', '10000', 'gone', *range(101, 110)])}"

    def quake_fact(self) -> dict:
        day = self.pick(["06-01", "07-09", "07-16", "07-20", "08-08", "08-15"])
        event_time = datetime.fromisoformat(f"2023-{day}T12:00") + timedelta(
            microseconds=self.pick([-1, 0, 1])
        )
        return {
            "dt": event_time.date(),
            "time": event_time,
            "magnitude": self.pick([4.0, 5.0, 6.0, 7.0, None, *NON_FINITE]),
            "sig": None if day == "06-01" else self.mostly(7),
            "place_id": self.mostly(self.stored_id("PLC-")),
            "alert_id": self.mostly(self.stored_id("ALT-")),
            "type_id": self.mostly("TYP-01"),
        }

    def indicator_fact(self) -> dict:
        return {
            "country_id": self.stored_id("CNT-"),
            "indicator_id": self.pick([self.stored_id("IND-"), "IND-102", "IND-103"]),
            "value": self.pick([0.0, 1.0, 2.0, 1e300, 1e-300, *NON_FINITE]),
            "year": self.pick([1986, 1999, 2001]),
        }

    def user_event(self) -> dict:
        timestamp = self.pick(
            ["2024-01-02", "2024-01-15", "2024-01-15T12:00", "2024-01-20"]
        )
        return {
            "event_id": self.pick(range(30)),
            "ts": self.mostly(
                datetime.fromisoformat(timestamp)
                - timedelta(microseconds=self.pick([0, 1]))
            ),
            "user_id": self.mostly(self.pick(range(-5, 90))),
            "value": self.mostly(1.5, math.nan),
        }
