"""Time-zone-independent time arithmetic and strict parsing of numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
# An optional sign followed by ASCII digits: the only text accepted as an integer.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Digits with an optional fraction and sign: text accepted as a decimal number.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a DOUBLE, exact to the microsecond."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Number of the ``seconds``-wide UTC bucket that holds ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def parse_int(text: Column | str, type_name: str = "int") -> Column:
    """Integer value of text that is, after trimming spaces, an optional sign and digits in range.

    Anything else, including an empty string, gives NULL. ``'007'`` is 7; ``'1.0'``, ``'1e3'`` and
    ``'x1'`` are NULL, as is a value outside the range of ``type_name``.
    """
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast(type_name))


def is_castable_int(text: Column | str, type_name: str = "int") -> Column:
    """TRUE when :func:`parse_int` gives a value; FALSE for NULL and everything else."""
    return parse_int(text, type_name).isNotNull()
