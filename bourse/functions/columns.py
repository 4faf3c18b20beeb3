"""Scalar column expressions.

All of them are built from `pyspark.sql.functions`, so they stay inside
whole-stage code generation and never depend on the session time zone.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_date(c) -> Column:
    """Epoch milliseconds to the calendar date, flooring toward minus infinity.

    Works on integers only, so hours past midnight never change the day and
    no time zone is involved.
    """
    c = _col(c)
    days = (c - F.pmod(c, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def epoch_us_to_timestamp(c) -> Column:
    """Epoch microseconds to a zone-free timestamp holding the UTC wall time."""
    return F.timestamp_add("MICROSECOND", _col(c), F.expr(_EPOCH_NTZ))


def timestamp_to_epoch_us(c) -> Column:
    """Zone-free timestamp (UTC wall time) to epoch microseconds."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(c))


def date_to_epoch_ms(c) -> Column:
    """Date to epoch milliseconds of its midnight."""
    return F.unix_date(_col(c)).cast("long") * F.lit(MS_PER_DAY)


def round_half_away(c, scale: int = 4) -> Column:
    """Round a double to `scale` decimals, halves away from zero.

    The value goes through a decimal so both the rounding rule and the digits
    are those of its decimal form; values a decimal cannot hold (NaN,
    infinities, |x| >= 1e19) are returned unchanged.
    """
    c = _col(c)
    rounded = F.round(c.try_cast("decimal(28,9)"), scale).cast("double")
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.coalesce(rounded, c))


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes through."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_blank(c) -> Column:
    """True for NULL, empty or spaces-only text (U+0020 only)."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def strip_spaces(c) -> Column:
    """Strip leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(_col(c))


# Characters escaped for HTML output, in the order applied ('&' must be first).
HTML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")]


def html_escape(c) -> Column:
    """Escape text for HTML; NULL stays NULL and other characters are kept."""
    out = _col(c)
    for raw, escaped in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


REDACTED = "***REDACTED***"
# Shape of a news-service key: "nk-", a key class, "-", then 32 hex digits.
SERVICE_KEY_PATTERN = r"nk-[A-Za-z0-9]+-[0-9a-fA-F]{32}"


def redact(c, secret: str | None = None) -> Column:
    """Mask service keys in free text.

    Every substring shaped like a service key is replaced, and so is `secret`
    when one is given, so a key never reaches a table even when the caller
    does not know it.
    """
    out = F.regexp_replace(_col(c), SERVICE_KEY_PATTERN, REDACTED)
    if secret:
        out = F.replace(out, F.lit(secret), F.lit(REDACTED))
    return out


def epoch_micros(moment: datetime) -> int:
    """Microseconds since 1970-01-01 of a UTC wall time (naive or aware)."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    delta = moment - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
