"""Domain model for the sensor fleet: topics, measure fields, shifts and shift requests."""

import re
from dataclasses import dataclass
from datetime import date

# Maps each of the five sensor topics to the payload field that holds its measure.
MEASURE_FIELDS = {
    "temperature": "temperature_celsius",
    "humidity": "humidity_percent",
    "pressure": "gas_status",
    "light": "light_intensity",
    "sound": "sound_level",
}
TOPICS = tuple(MEASURE_FIELDS)

# Despite its name this topic carries a 0/1 gas alarm.
GAS_TOPIC = "pressure"

# Topics that are also written to text logs, and the log field delimiter.
LOGGED_TOPICS = ("humidity", "pressure", "temperature")
LOG_SEPARATOR = " | "

# Site-local hours of the morning, afternoon and night shifts.
SHIFT_HOURS = {"manana": range(0, 12), "tarde": range(12, 18), "noche": range(18, 24)}

# Names and aliases accepted in requests, mapped to their canonical names.
SENSOR_NAMES = {topic: topic for topic in TOPICS} | {"gas": GAS_TOPIC}
SHIFT_NAMES = {shift: shift for shift in SHIFT_HOURS} | {"mañana": "manana"}

# The site's time zone. Jobs that take a zone also accept region names such as "America/Lima".
SITE_ZONE = "-05:00"

DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
HOUR_PATTERN = r"(?:[01][0-9]|2[0-3])"


class BadRequest(ValueError):
    """Raised when a request fails validation; ``status`` identifies the first failed check."""

    def __init__(self, status: str, detail: str):
        super().__init__(f"{status}: {detail}")
        self.status = status


def get_sensor_topic(sensor: str) -> str:
    """Resolve a sensor name or alias to its topic."""
    if sensor not in SENSOR_NAMES:
        raise BadRequest(
            "bad_sensor", f"{sensor!r} is not one of {', '.join(SENSOR_NAMES)}"
        )
    return SENSOR_NAMES[sensor]


def _parse_date(text: str) -> date:
    if not re.fullmatch(DAY_PATTERN, text):
        raise BadRequest("bad_date", f"{text!r} is not written yyyy-MM-dd")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise BadRequest(
            "bad_date", f"{text!r} is not a day of the calendar"
        ) from error


@dataclass(frozen=True)
class ShiftRequest:
    """A validated request for one topic, day and shift. Paths are only built from validated requests."""

    topic: str
    day: date
    shift: str

    @classmethod
    def parse(
        cls, sensor: str | None, day: str | date | None, shift: str | None
    ) -> "ShiftRequest":
        """Build a request, validating required arguments, shift, sensor and date in that order."""
        if not (sensor and day and shift):
            raise BadRequest(
                "missing_parameter", "sensor, day and shift are all required"
            )
        if shift not in SHIFT_NAMES:
            raise BadRequest(
                "bad_shift", f"{shift!r} is not one of {', '.join(SHIFT_NAMES)}"
            )
        return cls(get_sensor_topic(sensor), _parse_date(str(day)), SHIFT_NAMES[shift])

    @property
    def folders(self) -> list[str]:
        """The hour folders covered by this request, relative to the archive root."""
        return [
            f"{self.topic}/{self.day}--{hour:02d}" for hour in SHIFT_HOURS[self.shift]
        ]
