"""Display formatting of numbers for the dashboard cards.

Two-decimal text rounds the exact binary value of a double, ties to even:
2.675, whose binary value is a little lower, becomes '2.67'. A pattern given
to `format_number` does so, while `format_string` and decimal casts round the
shortest decimal form.
"""

from pyspark.sql import functions as F


def two_decimals(c):
    """'107.00', '-0.50'; NULL and NaN give NULL."""
    return _formatted(c, "0.00")


def signed_two_decimals(c):
    """'+3.00', '-0.50'; NULL and NaN give NULL."""
    return _formatted(c, "+0.00;-0.00")


def _formatted(c, pattern):
    return F.call_function("format_number", F.nanvl(c, F.lit(None).cast("double")), F.lit(pattern))


def money(c):
    """'$' then the value with two decimals, e.g. '$107.00' or '$-0.50'."""
    return F.concat(F.lit("$"), two_decimals(c))


def thousands(c):
    """An integer with ',' between groups of three digits, e.g. '1,234,567'."""
    return F.format_number(c, 0)
