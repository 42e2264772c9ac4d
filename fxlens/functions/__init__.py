"""Column expressions: number and date reading, rate arithmetic, payload parsing."""

from fxlens.functions.dates import date_label, midnight, normalize_date, read_day
from fxlens.functions.numbers import (
    NUMBER_PATTERN,
    change_percent,
    inverse_rate,
    is_anomaly,
    read_number,
    z_score,
)
from fxlens.functions.payloads import PAYLOAD_SCHEMA, json_rate, json_string, last_wins_entries, parse_payload_struct

__all__ = [
    "NUMBER_PATTERN",
    "PAYLOAD_SCHEMA",
    "change_percent",
    "date_label",
    "inverse_rate",
    "is_anomaly",
    "json_rate",
    "json_string",
    "last_wins_entries",
    "midnight",
    "normalize_date",
    "parse_payload_struct",
    "read_day",
    "read_number",
    "z_score",
]
