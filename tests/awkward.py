"""Small random tables with low-cardinality values, so ties, boundary values and dirty data often coincide.

All data here, including the corrupted JSON, is synthetic test data.
"""

import json
import random

from skyhex import tables as t
from tests.rows import at, assign_row_ids, payload

NAN = float("nan")
INFINITY = float("inf")
DAY = 24 * 60

# Offsets from now in minutes, covering every window boundary and age limit, plus whole hours.
_BOUNDARY_MINUTES = [
    -30 * DAY,
    -7 * DAY,
    -DAY,
    -130,
    -120,
    -70,
    -60,
    -45,
    -30,
    -20,
    -15,
    -10,
    -5,
    0,
    5,
]
_POSITIONS = [
    *[(0.03 * north, 0.05 * east) for north in (-1, 0, 1) for east in (-1, 0, 1)] * 3,
    *[
        (33.5, -97.0),
        (41.0, -84.5),
        (37.0, -90.0),
        (90.0, 180.0),
        (-90.0, -180.0),
        (0.0, 179.99),
    ],
    *[
        (90.01, 0.0),
        (0.0, -180.5),
        (NAN, 1.0),
        (1.0, INFINITY),
        (None, 1.0),
        (None, None),
    ],
]
_ORIGIN_CELLS = [
    f"hx6:{a}:{b}" for a in range(-4, 5) for b in range(-2, 3) if (a + b) % 2 == 0
]
_FAR_CELLS = [
    "hx6:1:0",
    "hx6:99999:1",
    "hx6:99998:0",
    "hx6:0:2000",
    "hx6:-4956:0",
    "hx6:-2478:860",
]
_MALFORMED_CELLS = [
    "hx6:100000:0",
    "hx6:-0:0",
    "hx6:02:0",
    "hx6:0:0 ",
    "hx6:2:0\n",
    "HX6:0:0",
    "",
]
# The last two values sort differently by code point than by UTF-16 code unit.
_AIRCRAFT = [
    *["a1"] * 4,
    "A1",
    "a1 ",
    "b2",
    "c3",
    "",
    "é",
    "\N{ROCKET}",
    "\N{FULLWIDTH TILDE}",
]
_CALLSIGNS = [
    "AB1     ",
    "AB1",
    "ab1",
    "\tC D\xa0",
    "\N{IDEOGRAPHIC SPACE}",
    "",
    "UNKNOWN",
    None,
]
_CONDITIONS = [
    "Clear",
    "Rain",
    "Rain",
    "Snow",
    "Drizzle",
    "rain",
    "Rain ",
    "Unknown",
    "5",
    'a"b',
]
_EDGE_CASE_CONDITIONS = ["", 5, 2.5, True, None, ["Rain"], {"main": "Rain"}]
_EDGE_CASE_PAYLOADS = [
    *[
        None,
        "null",
        "",
        "{}",
        " { } ",
        "[]",
        "5",
        '"Rain"',
        "<html>",
        "{'weather': []}",
    ],
    *[
        '{"weather": []}',
        '{"weather": [null]}',
        '{"weather": {"main": "Rain"}, "main": 5}',
    ],
    *['{"weather": [{"main": "Snow"}, 7], "main": {"temp": 2.7e2}, "wind": "calm"}'],
    *[
        payload("Rain")[:-1],
        payload("Rain")[:40],
        payload("Rain") + "x",
        payload("Rain") * 2,
    ],
    *(
        payload("Rain") + suffix
        for suffix in (',"cod":200', ',"value":{}', ',"closed":true} junk')
    ),
    f"[{payload('Rain')}]",
]
_EDGE_CASE_VECTOR_FIELDS = [
    None,
    "",
    "nan",
    "Infinity",
    "n/a",
    " 1.5 ",
    "+.5",
    "5.",
    "1e1",
    "1e999",
    "1f",
    "\t1",
]


def generate_tables(seed: int) -> dict[t.Table, list[dict]]:
    gen = _RowGenerator(seed)
    states = assign_row_ids(t.STATES, gen.many(gen.state, 700))
    weather_cells = gen.sample(_ORIGIN_CELLS + _FAR_CELLS + _MALFORMED_CELLS, 28)
    rows_by_table = {
        t.TILES: [
            dict(zip(t.TILES.columns, tile))
            for tile in [
                ("west", -1.0, -1.0, 1.0, 0.0),
                ("east", -1.0, 0.0, 0.0, 180.0),
                ("plains", 33.5, -97.0, 41.0, -84.5),
                ("inside out", 1.0, 1.0, -1.0, -1.0),
            ]
        ],
        t.CITY_FILES: [gen.city_file(file_id) for file_id in range(25)],
        t.CITY_DOCS: [gen.city_document(doc_id) for doc_id in range(80)],
        t.CITIES: [
            {"city_id": city_id, "cell": gen.cell(), **gen.names(), **gen.position()}
            for city_id in range(0, 60, 2)
        ],
        t.TILE_SNAPSHOTS: assign_row_ids(
            t.TILE_SNAPSHOTS, gen.many(gen.tile_snapshot, 90)
        ),
        t.REGION_SNAPSHOTS: assign_row_ids(
            t.REGION_SNAPSHOTS, gen.many(gen.region_snapshot, 60)
        ),
        t.STATES: states + gen.sample(states, 60),
        t.WEATHER_RESPONSES: assign_row_ids(
            t.WEATHER_RESPONSES, gen.many(gen.response, 120)
        ),
        t.WEATHER_RAW: assign_row_ids(t.WEATHER_RAW, gen.many(gen.raw_weather, 160)),
        t.WEATHER_CURRENT: [
            {
                "cell": cell,
                "last_updated": gen.maybe(gen.time()),
                "weather": gen.payload(),
            }
            for cell in weather_cells
        ],
        t.WEATHER_HISTORY: assign_row_ids(
            t.WEATHER_HISTORY, gen.many(gen.observation, 350)
        ),
        t.HITS: assign_row_ids(t.HITS, gen.many(gen.hit, 500)),
    }
    rows_by_table[t.AREA_WEATHER] = rows_by_table[t.WEATHER_HISTORY]
    rows_by_table[t.AIRWAY_STATES] = [
        row | {"flight_id": row["state_id"] % 12, "airway": "AB"[row["state_id"] % 2]}
        for row in rows_by_table[t.STATES]
    ]
    return {table: gen.sample(rows, len(rows)) for table, rows in rows_by_table.items()}


class _RowGenerator(random.Random):
    def many(self, factory, n: int) -> list:
        return [factory() for _ in range(n)]

    def maybe(
        self, value: object, alternatives: list = (None,), odds: float = 0.12
    ) -> object:
        return self.choice(alternatives) if self.random() < odds else value

    def time(self):
        minutes = self.maybe(
            self.choice(_BOUNDARY_MINUTES), range(-200, 10, 5), odds=0.4
        )
        minutes = self.maybe(minutes, [-40 * DAY], odds=0.06)
        return at(minutes, micros=self.choice([0, 0, 0, 0, -1, 1]))

    def filled_cell(self) -> str:
        return self.maybe(
            self.maybe("hx6:0:0", _ORIGIN_CELLS, 0.65),
            _FAR_CELLS + _MALFORMED_CELLS,
            0.2,
        )

    def cell(self) -> str | None:
        return self.maybe(self.filled_cell())

    def position(self, columns: tuple[str, str] = ("lat", "lon")) -> dict:
        return dict(zip(columns, self.choice(_POSITIONS)))

    def measure(self, *typical_values: float) -> float | None:
        return self.maybe(
            self.choice(typical_values), [None, NAN, INFINITY, -INFINITY], 0.2
        )

    def payload(self) -> str | None:
        def random_number(*typical_values: float) -> object:
            return self.maybe(
                self.choice(typical_values), [None, "n/a", "12", True, [1]]
            )

        base_payload = payload(
            self.maybe(self.choice(_CONDITIONS), _EDGE_CASE_CONDITIONS),
            temp=random_number(260, 270.25, 281.17, 300),
            humidity=random_number(20, 55, 90),
            wind=random_number(0, 4.2, 21),
            deg=random_number(0, 47, 270),
        )
        return self.maybe(base_payload, _EDGE_CASE_PAYLOADS, 0.2)

    def names(self) -> dict:
        names = [
            "Elm",
            " Elm\xa0",
            "e\N{COMBINING ACUTE ACCENT}",
            "\N{EM SPACE}",
            "",
            None,
        ]
        country = self.maybe("US", ["us", "US ", "", None], 0.25)
        return {
            "name": self.choice(names),
            "state": self.maybe("XA"),
            "country": country,
        }

    def city_document(self, doc_id: int) -> dict:
        id_fields = {"doc_id": doc_id, "id": self.maybe(self.randrange(40))}
        return id_fields | self.names() | {"coord": self.maybe(self.position())}

    def city_file(self, file_id: int) -> dict:
        def random_city() -> object:
            edge_cases = [None, True, "x", " 0.04 ", "1e1", "NaN", 95, [1]]
            coord = {
                axis: self.maybe(self.uniform(-0.2, 0.2), edge_cases, 0.2)
                for axis in ("lat", "lon")
            }
            fields = {
                "id": self.randrange(70),
                **self.names(),
                "coord": coord,
                "zoom": 1,
            }
            fields |= self.maybe({}, [{"_id": self.randrange(70)}], 0.3)
            corrupted = {
                k: self.maybe(v, [None, "7", 2.5, {}], 0.06) for k, v in fields.items()
            }
            return self.maybe(corrupted, [None, 5, '{"id": 1}', [], [{"id": 1}], {}])

        body = json.dumps(
            self.many(random_city, self.randrange(9)), indent=self.choice([None, 2])
        )
        malformed = [
            "",
            body[:-1],
            body + "]",
            f'{{"list": {body}}}',
            '{"id": 1}',
            "null",
        ]
        malformed.append(body + ',"count":1')
        name = self.choice(["towns.json", "towns.json.gz"])
        return {
            "file_id": file_id,
            "file_name": name,
            "body": self.maybe(body, malformed, 0.3),
        }

    def vector(self) -> list | None:
        lat, lon = (
            value if value is None else str(value) for value in self.choice(_POSITIONS)
        )
        fields = [
            self.choice(_AIRCRAFT),
            self.choice(_CALLSIGNS),
            "X",
            "1",
            "1",
            lon,
            lat,
            "900.5",
        ]
        fields += [
            self.choice(["true", "false", "True", " true"]),
            "80",
            "10",
            "-1",
            None,
            "950",
        ]
        corrupted = [
            self.maybe(field, _EDGE_CASE_VECTOR_FIELDS, 0.08) for field in fields
        ]
        return self.maybe(corrupted, [None, [], corrupted[:6], corrupted[:13]])

    def tile_snapshot(self) -> dict:
        epoch_s = int(self.time().timestamp())
        return {
            "tile_id": self.choice(["west", "east"]),
            "fetched_at": self.maybe(self.time()),
            "epoch_s": self.maybe(
                epoch_s, [None, -1, 0, 253402300799, 253402300800, 2**62]
            ),
            "states": self.maybe(self.many(self.vector, self.randrange(9))),
        }

    def region_snapshot(self) -> dict:
        def random_state() -> dict | None:
            aircraft = self.maybe(self.choice(_AIRCRAFT))
            id_fields = {"icao24": aircraft, "callsign": self.choice(_CALLSIGNS)}
            motion = {
                "velocity": self.measure(0.1, 1e21),
                "on_ground": self.maybe(False),
            }
            return self.maybe(
                id_fields | motion | self.position(("latitude", "longitude"))
            )

        return {
            "region_code": self.maybe(self.choice("ABCDEFGHIJab")),
            "ts": self.maybe(self.time()),
            "states": self.maybe(self.many(random_state, self.randrange(14))),
        }

    def report(self) -> dict:
        id_fields = {
            "icao24": self.choice(_AIRCRAFT),
            "callsign": self.choice(_CALLSIGNS),
        }
        return id_fields | self.position() | {"ts": self.time(), "cell": self.cell()}

    def state(self) -> dict:
        return self.report() | {
            "icao24": self.maybe(self.choice(_AIRCRAFT), odds=0.05),
            "on_ground": self.maybe(False, [True, None], 0.3),
            "velocity": self.measure(0, 120.5, 240),
            "heading": self.measure(0, 33.3, 359),
            "vert_rate": self.measure(-4, 0, 2.5),
            "baro_altitude": self.measure(2999.9, 3000, 7500, 11000),
        }

    def hit(self) -> dict:
        return self.report() | {
            "weather_ts": self.maybe(self.time()),
            "weather": self.payload(),
        }

    def observation(self) -> dict:
        return {
            "cell": self.filled_cell(),
            "fetched_at": self.time(),
            "weather": self.payload(),
        }

    def response(self) -> dict:
        http_fields = {
            "status": self.maybe(200, [None, 429], 0.2),
            "body": self.payload(),
        }
        return http_fields | {"cell": self.filled_cell(), "received_at": self.time()}

    def raw_weather(self) -> dict:
        return self.position() | {
            "cell": self.cell(),
            "units": self.maybe(
                "standard", [None, "metric", "imperial", "Metric"], 0.4
            ),
            "fetched_at": self.maybe(self.time()),
            "payload": self.payload(),
        }
