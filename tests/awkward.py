"""A synthetic snapshot with frequent nulls, duplicates, ties and boundary values.

The malformed payloads and the access key are fake test data.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tests.rows import document, response

NAMES = [
    "Port Quelvarra",
    "Ash",
    "Birch",
    "Cedar",
    "Dale",
    "Elm",
    "Fir",
    "Gorse",
    "Hazel",
    "Ivy",
]
EDGE_CASE_NAMES = [
    "ash",
    " Ash ",
    "Äsh",
    "Äsh",
    "",
    "Bi|rch",
    'Oak, "Old"\nTown',
    "🌧ak",
    "Ａak",
    "n" * 100,
    "n" * 101,
]
BAD_NUMBERS = [
    None,
    "N/A",
    "7,5",
    "NaN",
    "1d",
    "",
    " 12 ",
    "+3",
    3.5,
    True,
    [1],
    {"v": 1},
    -999,
    "1e999",
    2**31,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '"pending"',
    "{}",
    '{"current": {"temperature": 5}',
    '{"current": {}} x',
]

CITIES = [
    (1, "Port Quelvarra", "Norland", 10.0, 179.9),
    (2, "Ash", "Norland", 10.1, -179.9),
    (3, "Birch", None, 10.1, -179.9),
    (4, "Cedar", "Sudland", 10.3, -179.6),
    (5, "Dale", "Sudland", 10.6, -179.4),
    (6, "Elm", "Poleland", 89.9, 0.0),
    (7, "Fir", "Poleland", 89.9, 180.0),
    (8, "Gorse", "Poleland", 90.0, 77.0),
    (9, "Hazel", "Norland", 0.0, 0.0),
    (9, "Hazel", "Norland", 0.0, 0.0),
    (10, "Hazel", "Sudland", 91.0, 0.0),
    (10, "Ivy", "Norland", None, None),
    (None, "Äsh", "Norland", 1.0, 1.0),
    (11, None, "Norland", 1.0, 1.0),
    (12, "", "", 10.0, 180.0),
    (13, 'Oak, "Old"\nTown', " back\\slash ", 2.0, 2.0),
    (14, "Never Polled", "Norland", 10.0, 179.95),
    (15, "n" * 99, "Norland", 3.0, 3.0),
    (16, "Ｏak", "Norland", 4.0, 4.0),
    (17, "🌳ak", "Norland", 5.0, 5.0),
]

EDITIONS = {
    1: ["1,Ash,Norland,1,2"],
    2: [
        "city_id,city_name,country,latitude,longitude",
        "2,Ash,Norland,10.1,-179.9",
        "3,Birch,,10.1,-179.9",
        "9,Hazel,Norland,0,0",
        ',"Yew, ""Old""", Norland ,+1.e1,-.5',
        '"20",Ivy,"",,',
        ",,,,",
        "",
    ],
    3: ["1,Ash,Norland,1,2", '2,"Birch,Norland,1,2'],
    4: ["city_id,city_name,country,latitude,longitude", ""],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of all input tables, keyed by table name."""
    generator = _RowGenerator(seed)
    raw = [
        generator.raw_row(raw_id) for raw_id in generator.sample(range(-50, 9000), 2500)
    ]
    existing_keys = [
        (name, time)
        for _, name, _, time, *_ in raw
        if name is not None and time is not None
    ]
    call_keys = generator.sample(existing_keys, 60) + [
        (generator.name(), generator.time()) for _ in range(120)
    ]
    responses = [
        generator.response(seq, *generator.choice(call_keys)) for seq in range(400)
    ]
    lines = [
        (edition, line) for edition, csv_lines in EDITIONS.items() for line in csv_lines
    ]
    return {
        "raw_weather": raw,
        "api_responses": responses + generator.choices(responses, k=60),
        "load_documents": [
            generator.document(seq, *generator.choice(call_keys)) for seq in range(200)
        ],
        "cities": CITIES,
        "city_csv_lines": [(line_id, *line) for line_id, line in enumerate(lines)],
        "poll_list": [
            (
                entry,
                generator.name(),
                generator.time(),
                generator.maybe(generator.time(), 0.6),
            )
            for entry in range(40)
        ]
        + [(40, "Never Polled", datetime(2024, 2, 1, 0, 30), None)],
    }


class _RowGenerator(random.Random):
    def maybe(
        self, value: object, probability: float = 0.95, alternatives: list | None = None
    ) -> object:
        return (
            value
            if self.random() < probability
            else self.choice(alternatives or [None])
        )

    def name(self) -> str:
        return self.maybe(self.maybe(NAMES[0], 0.3, NAMES), 0.85, EDGE_CASE_NAMES)

    def time(self) -> datetime:
        day = self.choice(
            [
                datetime(2024, 2, 29),
                *[datetime(2024, 3, day) for day in (8, 9, 10, 10, 11, 11, 12)],
            ]
        )
        return day + timedelta(
            minutes=30 * self.randrange(40),
            microseconds=self.choice([0, 0, 0, 0, 1, -1, 120000]),
        )

    def number(self, *typical_values: float) -> object:
        return self.maybe(self.choice(typical_values), 0.93, BAD_NUMBERS)

    def payload(self, name: str | None) -> dict:
        is_low_variance = name in ("Birch", "Port Quelvarra")
        current = {
            "temperature": self.number(
                *(
                    [5] * 30 + [6]
                    if is_low_variance
                    else [-2, 0, 4.5, 5, 5.25, 13, 60, 61]
                )
            ),
            "feelslike": self.number(-5, 2, 3.5),
            "humidity": self.number(*([80] if is_low_variance else [0, 55, 100])),
            "pressure": self.number(1013),
            "wind_speed": self.number(
                *([10] if is_low_variance else [0, 9.5, 10, 50, 75])
            ),
            "wind_degree": self.number(270),
            "wind_dir": self.choice(["W", "W", " nne ", "West", 270, None]),
            "precip": self.number(0, 0.5, 1, 2),
            "cloudcover": self.number(100, "100", 100.0, 20),
            "weather_descriptions": self.choice(
                [
                    ["Clear"],
                    [" clear "],
                    ["Rain", "Thunder"],
                    [],
                    [None, "Mist"],
                    [""],
                    [7, "", "x"],
                    "Thunder",
                    None,
                ]
            ),
            "air_quality": self.maybe({"pm2_5": self.number(4.5)}, 0.5, [None, "none"]),
        }
        location = {
            "name": self.maybe(f"Place {len(name or '') + self.randrange(2)}"),
            "region": self.maybe("Coast"),
            "country": self.maybe("Norland", 0.7, [None, "norland", 7]),
            "lat": self.number("10.1", "10.3", "90", "91"),
            "lon": self.number("-179.9", "180"),
            "utc_offset": self.number("5.75", "-14.0", "14.01", "-0.125"),
        }
        fields = {
            "location": self.maybe(location, 0.95, [None, []]),
            "current": self.maybe(current, 0.97, ["off"]),
        }
        return fields | self.maybe(
            {},
            0.9,
            [{"alerts": [{"level": 4}, 1]}, {"alerts": {"level": 4}}, {"Current": {}}],
        )

    def raw_row(self, raw_id: int) -> tuple:
        name, time = self.name(), self.time()
        ingested_at = time + timedelta(hours=self.choice([0, 0, 0, 2, 30, -1]))
        metadata = {
            "city_name": self.maybe(name, 0.9, ["Other", 5, None]),
            "api_call_timestamp": self.maybe(
                time.isoformat(), 0.9, ["2024-02-30T00:00:00", str(time), 5]
            ),
            "ingestion_timestamp": time.isoformat(),
        }
        payload_json = json.dumps(
            self.payload(name) | {"_metadata": metadata}, indent=self.choice([None, 1])
        )
        source = self.choice(["primary_api", "primary_api", "relay", None, "s" * 51])
        payload = self.maybe(
            payload_json + self.choice(["", " \n"]), 0.95, MALFORMED_PAYLOADS
        )
        return (
            raw_id,
            self.maybe(name),
            payload,
            self.maybe(time),
            self.maybe(ingested_at),
            source,
        )

    def response(self, seq: int, name: str, time: datetime) -> tuple:
        errors = [
            '{"error": null}',
            '{"error": {"info": "Quota"}}',
            '{"\\u0065rror": 1}',
            '{"Error": {"error": 1}}',
        ]
        body = self.maybe(
            json.dumps(self.payload(name)),
            0.7,
            [*MALFORMED_PAYLOADS, *errors, '{"_metadata": 1}'],
        )
        error = self.maybe(
            None,
            0.9,
            ["", "No route to ?access_key=made-up&q=1 access_key= access_key=x"],
        )
        return response(
            seq,
            name,
            time,
            body,
            self.maybe(200, 0.8, [None, 399, 400, 599, 600]),
            error,
        )

    def document(self, seq: int, name: str, time: datetime) -> tuple:
        timestamp_str = self.maybe(
            time.isoformat().replace(".120000", ".12"),
            0.98,
            ["2024-03-01T24:00:00", "2024-03-01"],
        )
        row = document(
            seq,
            self.randrange(40),
            self.maybe(name, 0.98, [5, None]),
            timestamp_str,
            temperature=seq,
        )
        return self.maybe(row, 0.99, [(*row[:2], row[2] + "}")])
