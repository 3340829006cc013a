"""Tests for jobs on small inputs with hand-calculated expected results, covering ties, boundaries and nulls."""

import math
from datetime import date

import pytest

from sensorloom.plans import delivery, fleet, signals
from tests.awkward_fleet import write_table
from tests.support import BASE_TIME, assert_same_rows, time_at, message, make_reading

DAY = date(2025, 7, 24)
NEXT_DAY = date(2025, 7, 25)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **tables):
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        return job(spark, str(tmp_path))

    return run_job


def test_consumer_lag(run):
    messages = [
        message(0, "a"),
        message(4, "b", arrival=time_at(hours=1)),
        message(4, "b", arrival=time_at(hours=1)),
    ]
    commits = [(0, -1), (1, 1), (3, 1), (3, 1), (2, 2), (9, 3)]
    commit_rows = [
        ("g", "temperature", 0, offset, time_at(hours=hour)) for offset, hour in commits
    ]
    result_df = run(
        delivery.consumer_lag,
        topic_messages=messages,
        consumer_commits=[*commit_rows, ("g", "light", 0, 5, BASE_TIME)],
    )
    assert_same_rows(
        result_df.drop("group_name", "msg_partition"),
        [
            ("temperature", time_at(hours=-1), 0, None, 0, False),
            ("temperature", time_at(hours=1), 3, 5, 2, False),
            ("temperature", time_at(hours=2), 2, 5, 3, True),
            ("temperature", time_at(hours=3), 9, 5, 0, False),
            ("light", BASE_TIME, 5, None, 0, False),
        ],
    )


def test_offset_gaps(run):
    messages = [
        message(offset, None, arrival=time_at(hours=-offset))
        for offset in (3, 4, 4, 6, 10)
    ]
    other_partition_messages = [
        message(5, "x", "Temperature"),
        message(8, "x", partition=1),
    ]
    assert_same_rows(
        run(delivery.offset_gaps, topic_messages=messages + other_partition_messages),
        [
            ("temperature", 0, 5, 5, 1, time_at(hours=-4), time_at(hours=-6)),
            ("temperature", 0, 7, 9, 3, time_at(hours=-6), time_at(hours=-10)),
        ],
    )


def test_misfiled_readings(run):
    reading_times = [
        time_at(hours=18),
        time_at(hours=18, seconds=-1),
        time_at(hours=24),
        None,
    ]
    rows = [
        make_reading(n, time, 1.0, arrival=time_at(hours=23))
        for n, time in enumerate(reading_times)
    ]
    assert_same_rows(
        run(delivery.misfiled_readings, sensor_readings=rows).drop("topic"),
        [
            (DAY, "noche", 4, 1, 1, 1, 1, 0),
            (DAY, "tarde", 0, 0, 0, 0, 0, 1),
            (NEXT_DAY, "manana", 0, 0, 0, 0, 0, 1),
        ],
    )


def test_payload_field_profile(run):
    payloads = [
        '{"a": 1, "b": null}',
        '{"\\u0061": "1", "b": {"c": 1}}',
        '{"a": 2.5}',
        "{}",
        "[1]",
        None,
    ]
    messages = [
        message(n, body, arrival=time_at(hours=n)) for n, body in enumerate(payloads)
    ]
    assert_same_rows(
        run(
            delivery.payload_field_profile, topic_messages=[*messages, messages[0]]
        ).drop("topic"),
        [
            ("a", "number", 2, 0.5, BASE_TIME, time_at(hours=2), True),
            ("a", "string", 1, 0.25, time_at(hours=1), time_at(hours=1), True),
            ("b", "null", 1, 0.25, BASE_TIME, BASE_TIME, False),
            ("b", "object", 1, 0.25, time_at(hours=1), time_at(hours=1), False),
        ],
    )


def test_registry_audit(run):
    registered = [
        ("fine", "a"),
        ("moved", "a"),
        ("twin", "a"),
        ("twin", "b"),
        ("quiet", "a"),
        ("vague", None),
        (None, "a"),
    ]
    observed = [
        ("fine", "a"),
        ("fine", None),
        ("moved", "A"),
        ("twin", "b"),
        ("twin", "c"),
        ("vague", "c"),
        ("FINE", "a"),
    ]
    result_df = run(
        fleet.registry_audit,
        device_sensors=[
            (n, "temperature", sensor, location, "probe")
            for n, (sensor, location) in enumerate(registered)
        ],
        sensor_readings=[
            make_reading(
                n, None, None, sensor, location=location, arrival=time_at(hours=n)
            )
            for n, (sensor, location) in enumerate(observed)
        ],
    )
    assert_same_rows(
        result_df.drop("topic"),
        [
            ("fine", 1, 2, 0, time_at(hours=1), "ok"),
            ("moved", 1, 1, 1, time_at(hours=2), "misplaced"),
            ("twin", 2, 2, 1, time_at(hours=4), "cloned"),
            ("quiet", 1, 0, 0, None, "silent"),
            ("vague", 1, 1, 0, time_at(hours=5), "ok"),
            ("FINE", 0, 1, 0, time_at(hours=6), "unlisted"),
        ],
    )


def test_sensor_availability(run):
    rows = [
        make_reading(n, time_at(hours=hour), None)
        for n, hour in enumerate([0, 0.5, 3, 13.99])
    ]
    result_df = run(
        fleet.sensor_availability,
        device_sensors=[(device, "temperature", "s1", None, None) for device in (1, 2)],
        sensor_readings=[
            *rows,
            make_reading(9, time_at(hours=24), 1.0, sensor="unlisted"),
        ],
    )
    assert_same_rows(
        result_df.drop("topic"),
        [("s1", DAY, 4, 3, 0.125, 10), ("s1", NEXT_DAY, 0, 0, 0.0, 24)],
    )


def test_sensor_drift_trends(run):
    bump_points = [
        (time_at(days=day, hours=hour), hour**2 + 3.0 * (day == 1))
        for day in range(3)
        for hour in range(16)
    ]
    rising_points = [
        (time_at(days=day, hours=hour), hour + 0.5 * day)
        for day in range(2)
        for hour in range(24)
    ]
    series_by_sensor = {
        "bump": bump_points,
        "rising": rising_points,
        "too few": rising_points[1:],
    }
    rows = [
        (time, value, sensor)
        for sensor, points in series_by_sensor.items()
        for time, value in points
    ]
    rows = [make_reading(n, *row) for n, row in enumerate(rows)] + [
        make_reading(-1, time_at(days=-9), 99.0, "rising", arrival=BASE_TIME)
    ]
    assert_same_rows(
        run(fleet.sensor_drift_trends, sensor_readings=rows).drop("topic"),
        [("bump", 48, 0.0, math.sqrt(2)), ("rising", 48, 0.5, 0.0)],
    )


def test_calibrate_sensor_bias(run):
    rows = [
        (time_at(hours=hour), value, sensor)
        for hour in range(3)
        for sensor, value in (("warm", 22.0), ("cool", 18.0))
    ]
    rows += [
        (time_at(minutes=59), 21.0, "warm"),
        (time_at(minutes=1), 23.0, "warm"),
        (time_at(hours=3), 50.0, "warm"),
    ]
    rows = [make_reading(n, *row) for n, row in enumerate(rows)]
    rows += [
        make_reading(-n, BASE_TIME, 5.0 * n, f"nowhere{n}", location=None)
        for n in (1, 2)
    ]
    assert_same_rows(
        run(fleet.calibrate_sensor_bias, sensor_readings=rows),
        [
            ("warm", 3, 1.5),
            ("cool", 3, -1.5),
            ("nowhere1", 0, 0.0),
            ("nowhere2", 0, 0.0),
        ],
    )


def test_alarm_context(run):
    rows = [
        make_reading(1, BASE_TIME, 20.0),
        make_reading(2, BASE_TIME, 21.0, sensor=None),
        make_reading(3, time_at(minutes=30), math.nan),
        make_reading(4, time_at(hours=1), 1.0, topic="pressure"),
        make_reading(5, time_at(hours=1), 55.0, topic="humidity"),
        make_reading(6, time_at(hours=1, seconds=1), 1.0, topic="pressure"),
        make_reading(7, time_at(hours=1), 1.0, topic="pressure", location=None),
        make_reading(8, time_at(hours=1), 30.0, location=None),
        make_reading(9, time_at(hours=1), 0.0, topic="pressure"),
    ]
    assert_same_rows(
        run(signals.alarm_context, sensor_readings=rows).drop(
            "sensor_id", "location", "reading_time"
        ),
        [
            (4, 21.0, BASE_TIME, 55.0, time_at(hours=1)),
            (6, None, None, 55.0, time_at(hours=1)),
            (7, None, None, None, None),
        ],
    )


def test_site_alarm_incidents(run):
    alarm_flags = [
        ("a", 0, 1),
        ("a", 10, 0),
        ("b", 10, 1),
        ("b", 20, 0),
        ("c", 15, 1),
        ("c", 15, 0),
    ]
    alarm_flags += [("a", 21, 1), ("b", 30, 1)]
    locations = {"a": "north/lab", "b": "north", "c": "north/dock"}
    rows = [
        make_reading(n, time_at(minutes=m), float(flag), s, "pressure", locations[s])
        for n, (s, m, flag) in enumerate(alarm_flags)
    ]
    assert_same_rows(
        run(
            signals.site_alarm_incidents,
            sensor_readings=[
                *rows,
                make_reading(9, BASE_TIME, 1.0, "d", "pressure", None),
            ],
        ),
        [
            ("north", BASE_TIME, time_at(minutes=20), 2, 1),
            ("north", time_at(minutes=21), time_at(minutes=90), 2, 2),
        ],
    )


def test_resample_quarter_hours(run):
    rows = [
        make_reading(n, time_at(minutes=m), v)
        for n, (m, v) in enumerate([(0, 99.0), (0, 10.0), (60, 14.0), (121, 0.0)])
    ]
    rows += [
        make_reading(8, time_at(minutes=5), 1.0, topic="pressure"),
        make_reading(9, time_at(minutes=20), 0.0, topic="pressure"),
    ]
    assert_same_rows(
        run(signals.resample_quarter_hours, sensor_readings=rows).drop(
            "topic", "sensor_id"
        ),
        [
            (BASE_TIME, 10.0, "observed"),
            (time_at(minutes=15), 11.0, "interpolated"),
            (time_at(minutes=30), 12.0, "interpolated"),
            (time_at(minutes=45), 13.0, "interpolated"),
            (time_at(minutes=60), 14.0, "observed"),
            (time_at(minutes=15), 1.0, "held"),
        ],
    )


def test_time_weighted_means(run):
    points = [(10, 99.0), (10, 10.0), (23.5, 40.0), (24.25, 0.0), (24.5, math.inf)]
    rows = [
        make_reading(n, time_at(hours=hour), value)
        for n, (hour, value) in enumerate(points)
    ]
    assert_same_rows(
        run(signals.time_weighted_means, sensor_readings=rows).drop(
            "topic", "sensor_id"
        ),
        [(DAY, 5400.0, 20.0), (NEXT_DAY, 4500.0, 8.0)],
    )
