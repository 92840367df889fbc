"""Small text rules shared by the map and catalogue queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Text without leading and trailing blanks; empty text becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def is_digits(c) -> Column:
    """True for a non-empty name made only of ASCII digits."""
    return _col(c).rlike(r"^[0-9]+\z")


def natural_order_keys(c) -> list[Column]:
    """Sort keys: all-digit names first by numeric value, then the rest by code point.

    Digit names of any length compare by value: without leading zeros, first by
    length and then by text. ``07`` and ``7`` are ordered by code point among
    themselves.
    """
    c = _col(c)
    digits = is_digits(c)
    value = F.when(digits, F.regexp_replace(c, "^0+", ""))
    return [
        F.when(digits, F.lit(0)).otherwise(F.lit(1)),
        F.length(value),
        value,
        c,
    ]


def strict_concat(*parts) -> Column:
    """Concatenation that is NULL as soon as one part is NULL."""
    return F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])


def as_double(c) -> Column:
    """Text (or number) read as DOUBLE; NULL when it is not numeric."""
    return F.trim(_col(c).cast("string")).try_cast("double")


def popup(vehicle, line) -> Column:
    """Popup text of a vehicle marker: ``Bus <vehicle> on line <line>``."""
    return strict_concat(F.lit("Bus "), _col(vehicle), F.lit(" on line "), _col(line))
