"""Casts from the extract's strings.

Measures load leniently: a value that is not an optional sign and decimal
digits inside the 32-bit range becomes NULL.  Attributes that make up the
dimensions load strictly: a non-NULL value that does not convert stops the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WS_CHARS = " \t\n\x0b\x0c\r"
WS = r"[ \t\n\x0B\f\r]"
_INTEGER = rf"^{WS}*([+-]?[0-9]+){WS}*$"


def blank_to_null(c: Column) -> Column:
    """NULL for an empty or all-white-space string, else the value unchanged."""
    return F.when(F.trim(c, F.lit(WS_CHARS)) == "", F.lit(None).cast("string")).otherwise(c)


def lenient_int(c: Column) -> Column:
    """The trimmed value as an int when it is ``[+-]digits`` within 32 bits, else NULL."""
    return F.regexp_extract(c, _INTEGER, 1).try_cast("int")


def strict_int(c: Column, what: str) -> Column:
    """As :func:`lenient_int`, but a non-NULL value that does not convert raises."""
    value = lenient_int(c)
    return F.when(
        c.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"{what}: not an integer: '"), c, F.lit("'"))),
    ).otherwise(value)


def strict_date(c: Column, what: str, fmt: str = "yyyy-MM-dd") -> Column:
    """The value parsed with ``fmt`` as a date; a non-NULL value that does not parse raises."""
    value = F.try_to_date(c, fmt)
    return F.when(
        c.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"{what}: not a {fmt} date: '"), c, F.lit("'"))),
    ).otherwise(value)
