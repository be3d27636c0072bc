"""Generate test tables from small value pools so that ties, duplicates and boundary values are common.

All data is synthetic, including the deliberately malformed payloads, response bodies and CSV lines.
"""

import math
import random
from datetime import datetime, timedelta, timezone

from tests.builders import payload, make_response

LONG_NAME = "Saint Velmora upon the Long and Winding Northern Estuary"
COMMON_NAMES = ["Rabat", "Rabat", "Rabat", "Casablanca", "Marrakech", "Fès"]
EDGE_CASE_NAMES = [
    *(
        None,
        "",
        "  ",
        " rabat\xa0",
        "RABAT",
        "Rabat-Salé",
        "Marrakesh",
        "Marrakech-Casablanca",
        "Fes",
        "fes",
    ),
    *(
        'Port "Vel", Old',
        "back\\slash,",
        "two\nlines",
        "ⴰⴳⴰⴷⵉⵔ",
        "￮place",
        "🌧place",
        "Unknown",
        LONG_NAME,
    ),
]
COMMON_TEMPERATURES = [15.0, 25.0, 25.0, 30.0, 32.5, 35.0, 41.25]
EDGE_CASE_TEMPERATURES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -999.0,
    298.15,
    -90.0,
    60.0,
    60.01,
    0.0,
    24.996,
]
COMMON_HUMIDITIES = [50, 50, 71]
EDGE_CASE_HUMIDITIES = [None, -1, 0, 100, 255]
EDGE_CASE_TIMES = [
    *(
        None,
        "",
        "2024-02-30 10:00:00",
        "2024-03-09 24:00:00",
        "2024-03-09 23:59:60",
        "0000-00-00 00:00:00",
    ),
    *(
        "2024-03-09T10:00:00",
        "2024-3-09 10:00:00",
        " 2024-03-09 10:00:00",
        "2024-03-09 10:00:00\n",
        "2024-03-09",
    ),
    *(
        "2000-01-01 00:00:00",
        "1969-12-31 23:59:59",
        "2024-04-14 02:30:00",
        "2024-04-15 00:00:00",
    ),
    "2024-04-14 00:00:00",
    *(
        "2024-04-01 00:00:00",
        "2024-03-31 23:59:59",
        "2024-03-10 02:30:00",
        "2025-01-20 07:08:09",
        "pending",
    ),
]
BAD_PAYLOADS = [
    *(
        None,
        b"",
        b"ping",
        b"null",
        b"7",
        b'"beat"',
        b"{}",
        b"[" + payload() + b"]",
        payload()[:-9],
        payload() + b"}",
    ),
    *(
        payload() + payload(),
        b'{"CityName": "R\xffbat"}',
        b"{'CityName': 'Rabat'}",
        b'{"cityname": "Rabat"}',
    ),
    *(
        payload(name=404),
        payload(name=True),
        payload(temperature="21.5"),
        payload(temperature=True),
        payload(time=5),
    ),
    *(
        payload(humidity=60.5),
        payload(humidity=2**32),
        payload(CreationDate=""),
        payload(CreationDate="2024/04/15"),
    ),
    payload(Origin={"CityName": "relay"}),
]
BAD_BODIES = [
    *(
        None,
        "",
        "<html>",
        "null",
        f"[{make_response()}]",
        make_response()[:-3],
        make_response() + " trailing",
        "{}",
    ),
    *(
        '{"name": "Fès", "main": null}',
        '{"name": "Fès", "main": {"temp": 1}}',
        '{"name": "Fès", "main": "off"}',
    ),
    *(
        '{"main": {"name": "Fès", "temp": 1, "humidity": 2}}',
        make_response(None, None, None),
        make_response(7, "1", 2.5),
    ),
]
POSITIONS = [
    (34, -6.8),
    (34.000001, -6.8),
    (34.002, -6.8),
    (34.02, -6.8),
    (33.6, -7.6),
    (90, 5),
    (0, 180),
    (0, -180),
]
BODY_DETAILS = {
    "coord": [
        *({"lat": lat, "lon": lon} for lat, lon in [*POSITIONS, (91, 0), ("34", 1)]),
        None,
        [34, -6.8],
    ],
    "dt": [
        1710000000,
        1710000000,
        1710000600,
        0,
        -1,
        253402300799,
        253402300800,
        1.0,
        "5",
        None,
    ],
    "wind": [{"speed": 3.5}, {"speed": 4}, {"speed": "calm"}, 7],
    "weather": [
        [{"main": "Rain"}, 5],
        [{"main": 800}],
        ['{"main": "Text"}'],
        [],
        {"main": "Clear"},
    ],
}
EDGE_CASE_LINES = [
    *(
        "",
        "  ",
        ",,,,",
        "Rabat,1",
        "CityName,Temperature,Humidity,CreationTime,CreationDate",
        '"Cut, short',
    ),
    *(
        '"Port \\"Vel\\", Old",warm,47.5,2024-03-09 10:00:00,',
        '"a,b,c,d,e",1,2',
        " Fès ,NaN,3,,x,extra",
        '"",1,2,3,4',
    ),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    detail_rng = random.Random(seed)

    def sample_value(common_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.25 else common_values)

    def sample_offset(hours: int) -> timedelta:
        return timedelta(
            hours=rng.randrange(hours), seconds=rng.choice([0, 0, 1, 900, 3599])
        )

    def make_reading() -> tuple:
        valid_time = str(datetime(2024, 3, 5) + sample_offset(24 * 9))
        return (
            sample_value(COMMON_NAMES, EDGE_CASE_NAMES),
            sample_value(COMMON_TEMPERATURES, EDGE_CASE_TEMPERATURES),
            sample_value(COMMON_HUMIDITIES, EDGE_CASE_HUMIDITIES),
            sample_value([valid_time], EDGE_CASE_TIMES),
        )

    def to_payload(row: tuple) -> bytes:
        name, temperature, *rest = row
        return payload(
            name,
            temperature if temperature is None or math.isfinite(temperature) else None,
            *rest,
        )

    def make_body() -> str:
        details = {
            key: detail_rng.choice(values) for key, values in BODY_DETAILS.items()
        }
        return make_response(
            sample_value(COMMON_NAMES, EDGE_CASE_NAMES),
            rng.choice(COMMON_TEMPERATURES),
            **details,
        )

    def make_csv_line() -> str:
        fields = [
            rng.choice(values)
            for values in (COMMON_NAMES, COMMON_TEMPERATURES, COMMON_HUMIDITIES)
        ]
        fields += [
            datetime(2024, 3, 12) + sample_offset(72),
            rng.choice(["", "2024-03-12T10:00:00.000Z"]),
        ]
        return sample_value([",".join(map(str, fields))], EDGE_CASE_LINES)

    readings = [make_reading() for _ in range(1200)]
    stored_readings = [
        (*row, rng.choice([None, "", "2024-03-09T10:00:00.000Z"]))
        for row in readings + readings[:200]
    ]
    topic_start = datetime(2024, 4, 13, 12, tzinfo=timezone.utc)
    topic_messages = [
        (
            topic_start + sample_offset(96),
            position % 3,
            position,
            sample_value(
                [to_payload(sample_value(readings, [make_reading()]))], BAD_PAYLOADS
            ),
        )
        for position in rng.sample(range(900), 700) + [2**40, 2**40 + 63, 2**40 + 66]
    ]
    fetch_start = datetime(2024, 3, 9, 20, tzinfo=timezone.utc)
    responses = [
        (
            fetch_id,
            rng.choice([1, 1, 2, 3, 4, 5, 6, 999, None]),
            sample_value(COMMON_NAMES, EDGE_CASE_NAMES),
            sample_value([200], [None, 204, 399, 400, 499, 500, 599, 600]),
            sample_value([make_body()], BAD_BODIES),
            None,
            fetch_start
            + sample_offset(14)
            + timedelta(microseconds=rng.choice([0, 999_999])),
        )
        for fetch_id in rng.sample(range(5000), 600)
    ]
    file_contents = [
        rng.choice(["\n", "\r\n"]).join(
            make_csv_line() for _ in range(rng.randrange(5))
        )
        for _ in range(250)
    ]
    file_names = [f"part-{index:05}.csv" for index in range(320)]
    file_names += [
        "part-a b+%41[é].csv",
        "part-.csv",
        "Part-1.csv",
        "part-1.csv.bak",
        ".part-1.csv",
        "_tmp.csv",
    ]
    zones = [
        None,
        "",
        "UTC",
        "Asia/Kolkata",
        "America/New_York",
        "Nowhere/Velmora",
        "+02:00",
        "utc",
    ]
    watchlist_names = [
        *COMMON_NAMES,
        *EDGE_CASE_NAMES,
        "Rbat",
        "Rabatte",
        "Csablanka",
        "xy",
        "ⴰⴳⴷⵉⵔ",
        LONG_NAME[1:-1],
        "Oslo",
    ]
    return {
        "stored_readings": stored_readings,
        "topic_messages": topic_messages,
        "api_responses": responses,
        "archive_files": [
            (name, topic_start + sample_offset(5), rng.choice(file_contents))
            for name in file_names
        ],
        "poll_cities": [
            (city_id, name, zones[city_id % 8])
            for city_id, name in enumerate([*watchlist_names, "a&b=~*+%"])
        ],
        "watchlists": [
            (rng.randrange(6), rng.randrange(1, 9), rng.choice(watchlist_names))
            for _ in range(150)
        ],
        "name_rules": [
            (5, "contains", "casablanca", "Casablanca"),
            (3, "contains", "marrake", "Marrakesh"),
            (4, "equals", "rabat", "Rabat"),
            (6, "contains", "f.s", "Pattern"),
            (7, "contains", "FES", "Upper"),
            (8, "equals", "", "Blank"),
            (1, "off", "rabat", "Off"),
            (2, "contains", None, "Unfinished"),
            (0, "contains", "a", None),
        ],
    }
