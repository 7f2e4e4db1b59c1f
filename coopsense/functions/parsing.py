"""Text-to-value parsing for raw exports and report files.

Every parser is a plain column expression, so parsing stays inside the JVM's
generated code and never calls Python per row. A value that cannot be read
becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that means "missing" in an export, after trimming: the empty string and
# the usual spreadsheet and dataframe null markers.
NULL_TOKENS = [
    "", "NULL", "null", "NaN", "nan", "NA", "N/A", "n/a", "None", "<NA>", "#N/A",
    "#N/A N/A", "#NA", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# An optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A decimal numeral: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Date and time of day, separated by a space or a 'T'.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Trim surrounding white space; null tokens become null."""
    text = F.regexp_replace(_col(c).cast("string"), r"^\s+|\s+$", "")
    return F.when(~text.isin(NULL_TOKENS), text)


def parse_integer(c, type_name: str = "bigint") -> Column:
    """Whole number in range of ``type_name``; anything else (``M17``, ``17.0``) is null."""
    text = clean_text(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def parse_decimal(c) -> Column:
    """Decimal numeral as a double; ``1d``, ``1f``, ``1,5`` or ``abc`` are null."""
    text = clean_text(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_whole_number(c, type_name: str = "int") -> Column:
    """A number whose value is whole, such as ``17`` or ``17.0``; other values are null."""
    value = parse_decimal(c)
    return F.when(value == F.floor(value), value.try_cast(type_name))


def parse_timestamp(c) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` (or with ``T``) as a zone-less timestamp.

    Text that is not in that shape, or that names no real calendar instant
    (a 30 February, hour 24), is null.
    """
    text = clean_text(c)
    spaced = F.regexp_replace(text, "T", " ")
    return F.when(text.rlike(TIMESTAMP_PATTERN), spaced.try_cast("timestamp_ntz"))


def parse_label(c) -> Column:
    """Anomaly label: the text read as a number and truncated toward zero.

    Missing, empty or non-numeric text is 0, so ``1.9`` is 1, ``0.4`` is 0 and
    ``x`` is 0.
    """
    value = parse_decimal(c)
    whole = F.when(F.abs(value) < F.lit(2.0 ** 31), F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value)))
    return F.coalesce(whole.cast("int"), F.lit(0))
