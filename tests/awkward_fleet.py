"""Generate a small synthetic fleet dataset with a high rate of edge cases.

Timestamps are coarse-grained, so ties and gaps of exactly a minute, ten minutes or an hour are common. The data
is skewed: one sensor produces a third of the rows. Malformed payloads, paths and log lines are synthetic.
"""

import math
import random
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from sensorloom.model import LOGGED_TOPICS, TOPICS
from sensorloom.sources.tables import SCHEMAS
from tests.support import time_at, payload

_LOCATIONS = [
    "a/Almacén",
    "a/almace\u0301n",
    " A/ALMACÉN ",
    "a/almacen",
    "a/lab | 2",
    'b/"x"\\',
    "b",
    "/",
    "",
    None,
]
_SENSORS = ["hot"] * 4 + ["s1", "s2", "S1", " s1", "", "17", None]
_MALFORMED_PAYLOADS = [
    b"",
    b" ",
    b"{}",
    b"17",
    b"null",
    b"[1]",
    b"{'a': 1}",
    b'{"sensor_id": "cut',
    b"\xfe\xffup",
    b"a | b\r\nc",
]
_EDGE_CASE_FIELDS = [
    {"timestamp": 1753403400.25},
    {"timestamp": "2025-02-30T00:00:00Z"},
    {"timestamp": "1753403400"},
    {"sensor_id": 17},
    {"source_topic": None, "link": {"up": True}},
]


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to Parquet using the schema of the named input table."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE shape ({SCHEMAS[name].replace('timestamp_ntz', 'timestamp')})"
        )
        schema = connection.table("shape").to_arrow_table().schema
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / f"{name}.parquet")


class _FleetGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def rarely(self, default, *edge_cases):
        return self.pick(edge_cases) if self.random.random() < 0.08 else default

    def time(self):
        return time_at(
            hours=self.random.randrange(-20, 60),
            minutes=self.pick([0, 0, 1, 2, 10, 15, 59]),
        )

    def measure(self, *typical_values):
        return self.rarely(
            float(self.pick(typical_values)),
            None,
            math.nan,
            math.inf,
            -math.inf,
            0.0,
            -7.5,
            900.25,
        )

    def body(self, topic: str) -> bytes:
        measure = self.rarely(self.pick([0, 1, 21.005, -0.001]), None, "3", True, [1])
        overrides = self.rarely({}, *_EDGE_CASE_FIELDS)
        event_time = time_at(
            hours=self.pick([11, 12, 18, 2000]), seconds=self.random.randrange(3)
        )
        payload_topic = topic if topic in TOPICS else "light"
        text = payload(
            event_time,
            measure,
            self.pick(_SENSORS),
            payload_topic,
            location=self.pick(_LOCATIONS[4:]),
            **overrides,
        )
        return self.rarely(
            self.rarely(text.encode(), *_MALFORMED_PAYLOADS),
            text.encode().replace(b"2025", b"20\xe925"),
        )

    def sensor_readings(self):
        for reading_id in self.random.sample(range(-50, 9000), 4000):
            topic = self.pick([*TOPICS, "temperature", "Sound"])
            sensor = self.pick(_SENSORS)
            base_time = self.time()
            typical_values = (
                (0, 1, 1)
                if topic == "pressure"
                else (29,) if sensor == "s2" else (27, 28, 28.5, 30, 31)
            )
            measure = (
                self.measure(*typical_values)
                if sensor != "s2"
                else float(self.pick(typical_values))
            )
            location = (
                self.pick(_LOCATIONS) if self.random.random() < 0.3 else _LOCATIONS[0]
            )
            delay = timedelta(hours=5, seconds=self.rarely(0, 0.25, 600, 601, 90_000))
            event_time = self.rarely(
                base_time,
                None,
                base_time.replace(year=1969),
                base_time.replace(year=2036),
            )
            row = (
                topic,
                sensor,
                location,
                self.rarely("probe", None, ""),
                event_time,
                measure,
                base_time + delay,
            )
            yield reading_id, *row
            if self.random.random() < 0.1:
                yield reading_id + 10_000, *row

    def device_samples(self):
        for sample_id in range(700):
            values = (
                self.measure(10, 20, 25.5),
                self.measure(40, 95, 100),
                self.pick([0, 1, 1, 2, None]),
            )
            device = self.rarely(self.pick([1, 1, 1, 2, 3, 4]), 8, 9)
            row = (
                sample_id,
                device,
                self.time(),
                *values,
                self.measure(5),
                self.measure(40, 70),
            )
            yield from [row] * self.rarely(1, 2, 5)

    def device_sensors(self):
        for device in range(1, 8):
            for topic in self.random.sample([*TOPICS, "Sound"], 5):
                sensor = self.pick([*_SENSORS[3:], "spare"])
                yield device, topic, sensor, self.pick(_LOCATIONS), self.rarely(
                    "probe", None
                )

    def topic_messages(self):
        for offset in range(900):
            topic = self.pick([*TOPICS, "humidity", "Temperature"])
            arrival_time = time_at(
                hours=self.random.randrange(22, 31), minutes=self.pick([0, 30])
            )
            arrival_time += timedelta(microseconds=self.rarely(0, 5))
            row = (
                2**33 + offset,
                topic,
                offset // 500,
                arrival_time,
                None,
                self.rarely(self.body(topic), None, b"{}"),
            )
            yield from [row] * self.rarely(1, 2, 9)

    def consumer_commits(self):
        for _ in range(120):
            position = (
                self.pick([*TOPICS, "idle"]),
                self.pick([0, 1, 2]),
                2**33 + self.random.randrange(950),
            )
            yield self.pick(["archive-writer", "a/b=c", "", "007"]), *position, time_at(
                hours=self.random.randrange(20, 32)
            )

    def hour_files(self):
        for file_index in range(120):
            topic = self.pick([*TOPICS, "sound", "other"])
            valid_hour = f"2025-07-24--{self.pick([11, 12, 17, 18, 23])}"
            hour = self.rarely(valid_hour, "2025-07-24--24", "2025-02-30--01", "x")
            file_name = self.pick(["p", "p", ".p", "_p", "old/p", "é %20[1]"]) + str(
                file_index
            )
            content = self.pick([b"\n", b"\r\n"]).join(
                self.body(topic) for _ in range(self.random.randrange(12))
            )
            yield f"{topic}/{hour}/{file_name}", self.time(), self.rarely(
                content + self.pick([b"", b"\n", b"\r\r\n"]), None
            )

    def log_lines(self):
        for line_id in range(500):
            topic = self.pick([*LOGGED_TOPICS, "light"])
            body = self.body(topic).decode(errors="ignore").replace("\n", " ")
            line = f"2025-07-24T{self.pick([17, 18, 24])}:00:00 | {topic} | {body}"
            yield line_id, topic, self.rarely(
                line, "", line[9:], line[:25], body, " | | "
            )

    def shift_requests(self):
        for request_id in range(200):
            sensor = self.rarely(
                self.pick([*TOPICS, "gas"]), None, "", "Sound", "../sound"
            )
            day = self.rarely(
                "2025-07-24",
                None,
                "2025-7-24",
                "2025-02-30",
                "2025-07-24\n",
                "2031-01-01",
            )
            yield request_id, self.time(), sensor, day, self.pick(
                ["manana", "mañana", "tarde", "noche", "noche ", ""]
            )

    def sensor_inspections(self):
        for inspection_id in range(20):
            verdict = self.pick(["healthy", "stuck", None])
            sensor_key = self.pick(TOPICS), self.pick(_SENSORS[:-1])
            yield inspection_id, *sensor_key, date(
                2025, 7, self.pick([30, 31])
            ), verdict


def write_edge_case_fleet(folder: Path, seed: int = 0) -> None:
    """Generate all input tables and write them to ``folder``."""
    generator = _FleetGenerator(seed)
    for name in SCHEMAS:
        write_table(folder, name, list(getattr(generator, name)()))
