"""Small input tables in which almost every row is an edge case. All data is synthetic."""

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from thermogrid.sources.schemas import TABLE_SCHEMAS
from thermogrid.sources.tables import table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "array<int>": pa.list_(pa.int32()),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
NAN, INFINITY = float("nan"), float("inf")

CITY_COORDINATES = {
    "Alder": (40.0, -100.0),
    "alder": (40.0, -100.0),
    "Alder ": (40.0, -101.0),
    'Birch, "Old"': (40.0, -99.0),
    "Caf\u00e9": (41.2, -99.5),
    "Cafe\u0301": (-0.5, -0.5),
    "\uff3aed": (0.5, 0.5),
    "\U0001d419ed": (0.5, 0.5),
    "": (10.0, 179.9),
    "East": (10.0, -179.9),
    "Pole": (89.9, 0.0),
    "Over the pole": (89.9, 180.0),
}
REGION_BY_CITY = dict(
    zip(
        [*CITY_COORDINATES, "Unlisted"],
        ["N", "N", "N", "N", "n", "S", "S", "", "E", "E", "P", "P", "Lost"],
    )
)
BAD_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-1-05",
    " 2024-01-05",
    "2024-01-05 ",
    "2024-01-05\n",
    "2024-01-05T00",
    "2024",
]
BAD_NUMBERS = [
    "n/a",
    "",
    "12,480",
    "NaN",
    "Infinity",
    "-inf",
    "1e999",
    "12d",
    "0x1p3",
    "1 2",
]
BAD_BODIES = [
    None,
    "",
    "null",
    "[]",
    '[{"daily": {}}]',
    "7",
    "<html>",
    "{} trailing",
    "{}{}",
    "{'a': 1}",
    '{"a": {}',
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet. Tables missing from `tables` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns.items()]
        )
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(output_dir), name)
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    return _EdgeCaseGenerator(seed).tables()


def _days(start: str, count: int) -> list[dt.date]:
    return [
        dt.date.fromisoformat(start) + dt.timedelta(days=offset)
        for offset in range(count)
    ]


class _EdgeCaseGenerator(random.Random):
    history = [
        day
        for start, count in (
            ("2023-01-10", 8),
            ("2023-02-25", 7),
            ("2023-07-01", 9),
            ("2023-12-28", 20),
        )
        + (("2024-02-25", 8), ("2024-07-01", 9), ("2024-12-27", 10))
        for day in _days(start, count)
    ]
    requested = _days("2023-05-30", 4) + _days("2026-03-01", 4)

    def tables(self) -> dict[str, list[tuple]]:
        return {
            "city_list": [
                (city, *coordinates) for city, coordinates in CITY_COORDINATES.items()
            ],
            "region_map": [
                pair for pair in REGION_BY_CITY.items() if pair[0] != "Pole"
            ],
            "raw_weather": self.delivered(self.raw_records(self.weather_values)),
            "raw_energy": self.delivered(self.raw_records(self.energy_values)),
            "raw_files": self.raw_files(),
            "weather_payloads": self.delivered(self.weather_payloads()),
            "demand_payloads": self.delivered(self.demand_payloads()),
            "demand_readings": self.delivered(self.demand_readings()),
            "settled_demand": _EdgeCaseGenerator(0).settled_demand(),
            "source_outcomes": self.repeated(self.source_outcomes()),
        }

    def mostly(self, default, edge_cases, edge_case_rate=0.1):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def repeated(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 60)
        return self.sample(rows, len(rows))

    def delivered(self, rows):
        """Assign random ids to the rows, add some duplicates and shuffle the result."""
        ids = self.sample(range(-len(rows), 2 * len(rows)), len(rows))
        return self.repeated([(row_id, *row) for row_id, row in zip(ids, rows)])

    def instant(self, day, hours):
        return dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(
            hours=hours
        )

    def json_number(self, number, edge_case_rate=0.1):
        return self.mostly(
            number,
            [None, str(number), f" {number} ", True, [1], {"a": 1}, *BAD_NUMBERS],
            edge_case_rate,
        )

    def weather_values(self, city, day, date_str):
        mean = round((85 if day.month == 7 else 30) + self.uniform(-12, 6), 1)
        mean = self.mostly(
            mean, [None, 32.0, 80.0, 50.0, 70.0, 65.0, -0.1, -60.0, 140.0], 0.2
        )
        mean = self.mostly(
            mean, [NAN, INFINITY, -60.1, 140.1], 0.05 if day.year == 2024 else 0
        )
        mean = 20.1 if city in ("Pole", "Over the pole") and mean is not None else mean
        return (
            city,
            date_str,
            self.mostly(90.3, [None, NAN]),
            self.mostly(10.1, [None]),
            mean,
            0.0,
            None,
        )

    def energy_values(self, city, day, date_str):
        region = self.mostly(REGION_BY_CITY.get(city), [None, "N"], 0.05)
        demand = (
            1000.1
            if region == "S"
            else round(1000 + (day.toordinal() * 37) % 11 * 10.25, 2)
        )
        demand = self.mostly(
            demand, [None, 0.01, 500000.0, 4000.5], 0 if region == "S" else 0.1
        )
        demand = self.mostly(
            demand, [NAN, 0.0, -1.0, 500000.01], 0.05 if day.month == 1 else 0
        )
        return (
            city,
            region,
            date_str,
            demand,
            None,
            5.0,
            self.mostly(24, [None, 0, 23, 25]),
        )

    def raw_records(self, make_values):
        rows = []
        for day in self.sample(self.history, len(self.history) - 3):
            for city in [*REGION_BY_CITY, f"Only in {make_values.__name__}"]:
                for _ in range(
                    self.mostly(1, [0, 2, 3] if day.month in (7, 12) else [0])
                ):
                    partition_date = day + dt.timedelta(
                        days=self.mostly(0, [-1, 1, 40], 0.03)
                    )
                    ingested_at = self.instant(
                        day,
                        self.mostly(
                            30, [-5, 47.999, 48, 78, 78.001, 24 * 35, 24 * 70], 0.3
                        ),
                    )
                    key = (
                        self.mostly(city, [None], 0.02),
                        day,
                        self.mostly(day.isoformat(), BAD_DATES, 0.03),
                    )
                    rows.append((partition_date, *make_values(*key), ingested_at))
        return rows

    def raw_files(self):
        files = [
            (path, "[{}]")
            for path in (
                "notes.json",
                "raw/weather/year=2026/month=02/day=30/weather_1.json",
            )
        ]
        for day in _days("2026-01-01", 5) + _days("2026-02-08", 5):
            for dataset, metric_column in (
                ("weather", "temp_mean_f"),
                ("energy", "avg_demand_mwh"),
            ):
                for file_index, cities in enumerate(
                    (
                        list(CITY_COORDINATES)[:6],
                        list(CITY_COORDINATES)[self.mostly(6, [5]) :],
                    )
                ):
                    records = [
                        {
                            "city": self.mostly(city, [None]),
                            "date": self.mostly(
                                day.isoformat(), [*BAD_DATES, "2026-01-04"]
                            ),
                            metric_column: self.json_number(
                                self.mostly(80.0, [32, -70, 0], 0.03)
                            ),
                            "extra": {"city": "nested"},
                        }
                        | (
                            {"temp_max_f": self.json_number(90.25), "temp_min_f": 1}
                            if dataset == "weather"
                            else {
                                "region_id": "N",
                                "hours_collected": self.choice(
                                    [24, 24.0, "23.9", -1.5, 1e12, "x"]
                                ),
                            }
                        )
                        for city in cities
                    ]
                    text = json.dumps(
                        records, indent=2, ensure_ascii=self.random() < 0.5
                    )
                    text = self.mostly(
                        text,
                        [
                            "[]",
                            "",
                            text[:-2],
                            text + "]",
                            "{}",
                            "[1]",
                            "[{}, null]",
                            "[{}]",
                        ],
                        0.3,
                    )
                    partition_dir = f"raw/{dataset}/{day:year=%Y/month=%m/day=%d}"
                    files.append(
                        (
                            f"{partition_dir}/{dataset}_{day:%Y%m%d}_{file_index:05}.json",
                            text,
                        )
                    )
        return [
            (path, self.instant(dt.date(2026, 3, 1), self.uniform(0, 900)), text)
            for path, text in files
        ]

    def responses(self, make_body, failure_rate):
        """Generate zero or more successful responses to one request, plus occasional errors and malformed bodies."""
        successes = [
            (200, json.dumps(make_body()))
            for _ in range(self.mostly(self.choice([1, 1, 2]), [0], failure_rate))
        ]
        failures = [
            (200, self.choice(BAD_BODIES)),
            (200, json.dumps(make_body())[:-1]),
            (429, "{}"),
            (None, None),
        ]
        return successes + self.sample(failures, self.choice([0, 0, 1, 2]))

    def weather_payloads(self):
        def make_body(days):
            times = [
                self.mostly(day.isoformat(), BAD_DATES)
                for day in days * self.mostly(1, [0, 2])
            ]
            daily = {"time": self.mostly(times, [None, "soon", ["2020-01-01", *times]])}
            for name in (
                "temperature_2m_max",
                "temperature_2m_mean",
                "windspeed_10m_max",
            ):
                values = [
                    self.json_number(self.mostly(self.randrange(900) / 10, [999], 0.02))
                    for _ in times
                ]
                daily[name] = self.mostly(
                    values, [None, 5, {"time": []}, values[:-1], values + [1]]
                )
            return self.mostly({"daily": daily}, [{}, {"daily": None}, {"daily": [1]}])

        request_specs = [([day], 0.02) for day in self.requested] + [
            (_days("2023-05-29", 4), 0)
        ]
        return [
            (city, days[0], days[-1], self.instant(days[-1], 30), *response)
            for days, failure_rate in request_specs
            for city in REGION_BY_CITY
            for response in self.responses(
                lambda days=days: make_body(days), failure_rate
            )
        ]

    def demand_payloads(self):
        def make_body(day):
            data = [
                {
                    "period": self.mostly(
                        f"{day}T{hour:02}",
                        [None, f"{day}T24", f"{day}T3", "2020-01-01T00"],
                    ),
                    "type": self.mostly("D", ["d", "F", None]),
                    "value": self.json_number(self.randrange(1, 10**5) / 200, 0.015),
                }
                for hour in self.choices(range(24), k=self.choice([0, 2, 8, 24, 40]))
            ]
            data = self.mostly(data, [[5, None, *data], None, {"period": "x"}])
            return self.mostly({"response": {"data": data}}, [{}, {"response": "busy"}])

        return [
            (region, day, self.instant(day, 30), *response)
            for day in self.requested[1:]
            for region in ("N", "n", "S", "", "E", "P", "Unmapped")
            for response in self.responses(
                lambda day=day: make_body(day), 1 if day == self.requested[-1] else 0.2
            )
        ]

    def demand_readings(self):
        rows = []
        for region in ("N", "S", "", "Zero", "Unmapped", None):
            edge_cases = [None, *BAD_NUMBERS] + (
                [] if region == "Zero" else [" 99.5 ", "-3", "1e3", "+.5", "600000"]
            )
            for day in _days("2025-03-08", 3) + _days("2025-03-12", 4):
                bad_periods = [None, f"{day}T24", "2025-02-30T01", f"{day} 01"]
                for hour in range(self.choice([0, 0, 5, 6, 7]), 24):
                    for _ in range(self.mostly(1, [0, 2, 3], 0.3)):
                        value = (
                            "0"
                            if region == "Zero"
                            else str(self.choice([100, 100.125, 101.5, 102.005]))
                        )
                        period = self.mostly(f"{day}T{hour:02}", bad_periods, 0.03)
                        series = self.mostly("D", ["d", "D ", None], 0.05)
                        rows.append(
                            (
                                region,
                                period,
                                series,
                                self.mostly(value, edge_cases),
                                self.instant(day, 30),
                            )
                        )
        return rows

    def settled_demand(self):
        rows = []
        for region in ("N", "n", "S", "", "E", "P", "Unmapped", None):
            for day in self.history:
                for _ in range(self.mostly(1, [0, 2, 3], 0.3)):
                    hourly_mwh = self.choices([90, 100, 110], k=24)
                    hourly_mwh = [
                        self.mostly(mwh, [None, 0, 500000, 500001], 0.01)
                        for mwh in hourly_mwh
                    ]
                    hourly_mwh = self.mostly(
                        hourly_mwh, [None, [], hourly_mwh[1:], [*hourly_mwh, 100]]
                    )
                    rows.append(
                        (
                            region,
                            day,
                            self.mostly(100.0, [None, 0.0, NAN]),
                            hourly_mwh,
                            self.instant(day, 72),
                        )
                    )
        return self.delivered(rows)

    def source_outcomes(self):
        rows = []
        for deployment in (-1, 0, 2**40):
            for day in self.sample(_days("2025-08-25", 30), 26):
                for hours in self.sample(
                    [23.5, 30, 31, 24 * 9], self.choice([1, 1, 2, 3])
                ):
                    for source in self.mostly(
                        ["weather", "energy"],
                        [["weather"], ["energy"], ["Weather"]],
                        0.2,
                    ):
                        metrics = self.mostly(50, [None, 0, -1], 0.2), self.mostly(
                            900, [None]
                        )
                        error = self.mostly(
                            self.choice([None, ""]),
                            [" ", 'a; "b"\n\\', "100% déjà %s"],
                            0.2,
                        )
                        rows.append(
                            (
                                deployment,
                                day,
                                self.instant(day, hours),
                                source,
                                *metrics,
                                error,
                            )
                        )
        return rows
