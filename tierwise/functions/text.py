"""Parsing helpers for text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(col: Column | str) -> Column:
    """Text with leading and trailing white space (spaces, tabs, line breaks) removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


# A plain decimal number: optional sign, digits with an optional fraction, an
# optional exponent.  Spark's cast alone would also accept Java literals such
# as '52d' or '0x1p3'.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def to_number(col: Column | str) -> Column:
    """Text read as a double after :func:`strip`; text that is no number gives NULL.

    ``' 52 '`` and ``'52.0'`` both give 52.0; ``'NA'``, ``''`` and NULL give NULL.
    """
    text = strip(col)
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
