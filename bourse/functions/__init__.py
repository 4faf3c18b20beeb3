"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from bourse.functions.columns import (
    date_to_epoch_ms,
    epoch_micros,
    epoch_ms_to_date,
    epoch_us_to_timestamp,
    html_escape,
    is_blank,
    nan_to_null,
    redact,
    round_half_away,
    strip_spaces,
    timestamp_to_epoch_us,
)

__all__ = [
    "date_to_epoch_ms",
    "epoch_micros",
    "epoch_ms_to_date",
    "epoch_us_to_timestamp",
    "html_escape",
    "is_blank",
    "nan_to_null",
    "redact",
    "round_half_away",
    "strip_spaces",
    "timestamp_to_epoch_us",
]
