"""Text helpers for raw fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker that landed text uses for NULL.
NULL_MARKER = "\\N"

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), and an optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Characters at or below U+0020 at either end of a numeric field are ignored.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or exactly '' (no trimming)."""
    c = _col(c)
    return c.isNull() | (c == "")


def non_blank(c: Column | str) -> Column:
    """True when the value is neither NULL nor ''; a lone space is kept."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def strip_edges(c: Column | str) -> Column:
    """Drop leading and trailing characters at or below U+0020."""
    return F.regexp_replace(_col(c), _EDGE_CONTROL, "")


def is_plain_decimal(c: Column | str) -> Column:
    """True when the stripped text is a plain decimal such as -12.5 or 1.5E3."""
    return strip_edges(c).rlike(PLAIN_DECIMAL)


def text_field(c: Column | str) -> Column:
    """A landed text field: byte for byte, except the NULL marker."""
    c = _col(c)
    return F.when(c != NULL_MARKER, c)


def double_field(c: Column | str) -> Column:
    """A landed number: the plain decimal's value, otherwise NULL."""
    s = strip_edges(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))
