"""Feature formulas and value tests used by cleaning and feature derivation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """Null or NaN."""
    x = _col(c)
    return x.isNull() | F.isnan(x)


def is_finite(c) -> Column:
    """Neither null, NaN nor an infinity."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_or_null(c) -> Column:
    """Infinities become null; every other value passes through."""
    x = _col(c)
    return F.when(F.abs(x) != F.lit(float("inf")), x)


def hour_of_day(c) -> Column:
    """Wall-clock hour 0-23 of a zone-less timestamp."""
    return F.hour(_col(c)).cast("int")


def heat_index(temperature, humidity) -> Column:
    """Heat index as the models use it: the plain product of temperature and humidity."""
    return _col(temperature) * _col(humidity)


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds with fractions, for zone-less timestamps."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(1e6)


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, _col(c))
