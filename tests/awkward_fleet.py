"""A small synthetic fleet dataset with a high rate of data quality issues.

It includes nulls, NaN and infinities throughout, duplicate rows and keys, tied timestamps and
costs, text that needs quoting, malformed CSV lines, and skewed keys covering a third of a table.
"""

import random
from datetime import date, datetime, timedelta

from haulsight.functions.scores import CATEGORY_POINTS
from haulsight.schemas import FEEDS, SEVERITIES, SOURCE_COLUMNS
from tests.support import INFINITY, NAN

BIG_ID = 2**53 + 1
SHARED_DRIVER = 7
BUSY_TRIP = BIG_ID + 3
RESENT_TRIP = BIG_ID + 5
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "rainy",
    " Night ",
    "Küste",
    "Küste",
    "\U0001f69a",
    "～",
]
EDGE_CASE_STRINGS += [
    'say "no", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "it's ${x}",
]
EDGE_CASE_FIELDS = [
    "NA",
    '""',
    "n/a",
    "x",
    " 5",
    "5.5",
    "1e2",
    "25.0",
    '"7"',
    '"open',
    'a"b',
    "TRUE",
]
EDGE_CASE_FIELDS += [
    "2025-02-30",
    "2025-1-1",
    "9223372036854775808",
    "inf",
    "1,2",
    '"a,""b"""',
    "-0",
]
FEED_START = datetime(2025, 8, 28)


class RecordGenerator:
    """Generates records for the five source tables from a single seeded RNG."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def often(self, probability: float) -> bool:
        return self.random.random() < probability

    def score(self) -> float:
        if self.often(0.06):
            return self.random.choice(
                [NAN, INFINITY, -INFINITY, -1.0, 0.0, 10.0, 10.5, 9.425]
            )
        return self.random.randrange(101) / 10

    def word(self, valid_values) -> str:
        return self.random.choice(
            EDGE_CASE_STRINGS if self.often(0.08) else list(valid_values)
        )

    def record(self, source: str, key: int) -> list:
        values = [key, *getattr(self, source)()]
        return [None if self.often(0.03) else value for value in values]

    def trips(self) -> list:
        randrange = self.random.randrange
        trip_date = date(2024, 11, 20) + timedelta(
            randrange(25) if self.often(0.4) else randrange(420)
        )
        return [
            SHARED_DRIVER if self.often(0.35) else randrange(45),
            randrange(35),
            date(1970, 1, 1) if self.often(0.01) else trip_date,
            self.word(CATEGORY_POINTS["time_of_day"]),
            distance := self.score() * 200,
            (
                int(distance / 1.5) + randrange(9)
                if 0 < distance < 3000 and self.often(0.99)
                else randrange(3)
            ),
            self.score(),
            self.often(0.4),
        ]

    def drivers(self) -> list:
        age = self.random.choice([0, 16, 24, 25, 40, 55, 56, 80, 1987])
        return [
            age,
            self.score() * 2,
            self.score(),
            self.word("AB"),
            self.word(["North", "South"]),
        ]

    def vehicles(self) -> list:
        randrange = self.random.randrange
        vehicle_type = self.word(["Van", "Tanker"])
        return [
            randrange(-1, 33),
            self.score(),
            self.often(0.8),
            vehicle_type,
            randrange(520_000),
        ]

    def environment(self) -> list:
        weather, road = (
            self.word(CATEGORY_POINTS[c]) for c in ("weather_condition", "road_type")
        )
        return [weather, road, self.score(), self.word(["Dry", "Wet"])]

    def incidents(self) -> list:
        trip_id = BUSY_TRIP if self.often(0.33) else BIG_ID + self.random.randrange(640)
        cost = (
            self.score() * 20_000
            if self.often(0.2)
            else self.random.randrange(400) * 12.25
        )
        incident_type = self.word(["Collision", "Rollover"])
        return [
            trip_id,
            incident_type,
            self.word(SEVERITIES),
            self.often(0.3),
            max(cost, -50.0),
        ]

    def table(self, source: str, keys: list[int]) -> list[list]:
        rows = [
            self.record(source, key) for key in keys + keys[:: max(2, len(keys) // 8)]
        ]
        return self.with_copies(rows)

    def with_copies(self, rows: list[list]) -> list[list]:
        rows = rows + self.random.choices(rows, k=len(rows) // 12)
        return self.random.sample(rows, len(rows))

    def feed(
        self, source: str, keys: list[int], start: datetime, hours: int
    ) -> list[list]:
        messages = []
        for message_id, key in enumerate(keys):
            event_time = start + timedelta(hours=self.random.randrange(0, hours, 2))
            event_time += timedelta(microseconds=self.random.choice([0, 0, 0, 1, -1]))
            record = self.record(source, key)
            if source == "trips" and self.often(0.8):
                record[3] = event_time.date() - timedelta(
                    self.random.choice([0, 0, 1, 2])
                )
            if source == "incidents":
                record[1] = record[1] and BIG_ID + 560 + record[1] % 90
                record.append(self.random.choice([True, False, False, None]))
            if source == "drivers" and self.often(0.4):
                record[1:] = [
                    30,
                    NAN,
                    self.random.choice([1.0, 1.0, None]),
                    None,
                    "North",
                ]
            messages.append([message_id, event_time, *record])
        return self.with_copies(messages)

    def csv_file(self, source: str) -> list[str]:
        columns = [name for name in SOURCE_COLUMNS[source] if self.often(0.95)]
        columns += [
            extra for extra in ("note", "TRIP_ID", "", columns[0]) if self.often(0.15)
        ]
        if self.often(0.3):
            self.random.shuffle(columns)
        header = ",".join(f'"{name}"' if self.often(0.2) else name for name in columns)
        lines = [""] * self.often(0.2) + [header + '"' * self.often(0.05)]
        for key in range(self.random.choice([0, 30, 40, 50])):
            record = dict(
                zip(SOURCE_COLUMNS[source], self.record(source, key), strict=True)
            )
            if source == "incidents":
                record["trip_id"] = self.random.randrange(0, 60, 3)
            fields = [self.csv_field(record.get(name, "more")) for name in columns]
            lines.append(",".join(fields[: -1 if self.often(0.05) else None]))
            lines += [
                extra_line for extra_line in ("", header, " ") if self.often(0.03)
            ]
        return lines

    def csv_field(self, value) -> str:
        if self.often(0.04):
            return self.random.choice(EDGE_CASE_FIELDS)
        text = "" if value is None else str(value).replace("\n", " ")
        return (
            '"{}"'.format(text.replace('"', '""'))
            if '"' in text or self.often(0.1)
            else text
        )

    def csv_lines(self) -> list[list]:
        rows = [
            [11, "Übersicht/*.txt", 1, "No source in this one"],
            [12, "drivers.csv", 1, ""],
        ]
        for delivery_id in (3, 4, 9, 10, 100):
            for source in SOURCE_COLUMNS:
                file_name = (
                    f"{source}.csv" if self.often(0.85) else f"{source.title()}.CSV"
                )
                lines = enumerate(self.csv_file(source), start=1)
                rows += [
                    [delivery_id, file_name, line_no, line] for line_no, line in lines
                ]
        return self.random.sample(rows, len(rows))

    def receipts(self, messages: list[list]) -> list[list]:
        rows = [[-1, FEED_START]]
        for message_id, event_time, *_ in messages:
            delay = timedelta(hours=self.random.choice([0, 0, 2, 48, -2]))
            delay += timedelta(microseconds=self.random.choice([0, 0, 1, -1]))
            rows += [
                [message_id, None if self.often(0.1) else event_time + delay]
            ] * self.often(0.9)
        return self.with_copies(rows)


def generate_edge_case_fleet(seed: int = 0) -> dict[str, list[list]]:
    """Generate the rows of each input table, keyed by table name."""
    generator = RecordGenerator(seed)
    choices = generator.random.choices
    trip_ids = [BIG_ID + offset for offset in range(650)]
    statuses = choices(["SUCCESS", "WARNING", "SKIPPED"], [3, 1, 2], k=80)
    tables = {
        "trips": generator.table(
            "trips", trip_ids[:600] + [RESENT_TRIP] * 150 + [None] * 150
        ),
        "drivers": generator.table("drivers", list(range(3, 50))),
        "vehicles": generator.table("vehicles", list(range(2, 40))),
        "environment": generator.table("environment", trip_ids[:300] + trip_ids[330:]),
        "incidents": generator.table("incidents", list(range(300))),
        "trip_feed": generator.feed(
            "trips", choices(trip_ids[560:], k=400), FEED_START, 600
        ),
        "incident_feed": generator.feed(
            "incidents", choices(range(270, 330), k=150), FEED_START, 600
        ),
        "driver_updates": generator.feed(
            "drivers",
            choices(range(55), k=200) + [SHARED_DRIVER] * 100,
            datetime(2024, 11, 25),
            900,
        ),
        "csv_lines": generator.csv_lines(),
        "ingestion_log": [
            [
                3 * n,
                ("trips", "Trips")[n % 2],
                n * 7 % 5,
                9,
                status,
                FEED_START + timedelta(n),
                "",
            ]
            for n, status in enumerate(statuses)
        ],
    }
    return tables | {
        f"{feed}_arrivals": generator.receipts(tables[feed]) for feed in FEEDS.values()
    }
