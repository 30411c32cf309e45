"""Text normalisation used by the cleaning step and by case-insensitive matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from epiframe.functions.conversion import WS_CHARS


def rtrim_ws(c: Column) -> Column:
    """Remove trailing white space (spaces, tabs, line breaks)."""
    return F.rtrim(c, F.lit(WS_CHARS))


def fold(c: Column) -> Column:
    """Matching key that ignores case and trailing white space."""
    return F.upper(rtrim_ws(c))


def first_letter_upper(c: Column) -> Column:
    """First character upper-case and the rest lower-case (``ALL`` -> ``All``)."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))
