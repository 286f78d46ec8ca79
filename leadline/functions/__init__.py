"""Column functions: event time parsing, epoch seconds and elapsed hours, message decoding."""

from leadline.functions.time import (
    clean_time_text,
    elapsed_hours,
    epoch_seconds,
    has_fraction,
    has_zone,
    parse_event_time,
)
from leadline.functions.messages import decode_payload, parse_union, json_keys

__all__ = [
    "clean_time_text", "elapsed_hours", "epoch_seconds", "has_fraction", "has_zone",
    "parse_event_time", "decode_payload", "parse_union", "json_keys",
]
