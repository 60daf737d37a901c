"""Column expressions shared by the operators.  All stay inside the JVM."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(ts) -> Column:
    """Calendar month of a timestamp as ``yyyy-MM`` text."""
    return F.date_format(_col(ts), "yyyy-MM")


def elapsed_days(start, end) -> Column:
    """Whole days from ``start`` to ``end``, floored (−1 hour gives −1).

    The midnights between the two, less one if the last day isn't complete.
    This compares wall-clock times, so the session's time zone has no part in it.
    """
    start, end = _col(start), _col(end)
    midnights = F.datediff(end, start)
    return (midnights - (start + F.make_dt_interval(midnights) > end).cast("int")).cast("bigint")


def total_order_value(price="price", freight="freight_value") -> Column:
    """Price plus freight of one line (null when either is null)."""
    return _col(price) + _col(freight)


def map_values(col, mapping: Mapping) -> Column:
    """Look ``col`` up in a fixed mapping; unmapped values become null."""
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    return F.try_element_at(F.create_map(*pairs), _col(col))


def format_metric(x, digits: int = 2) -> Column:
    """A number as report text with thousands separators and fixed decimals."""
    return F.format_number(_col(x).cast("double"), digits)


def lexicographic_compare(cols: Sequence, values: Sequence, strict: bool) -> Column:
    """``(cols) > (values)`` (or ``>=`` when not strict) in tuple order.

    ``values`` are Python literals; each is cast to its column's type by
    the comparison.  Columns must be non-null.
    """
    cols = [_col(c) for c in cols]
    result = None
    for i in range(len(cols) - 1, -1, -1):
        lit = F.lit(values[i])
        if i == len(cols) - 1:
            term = cols[i] > lit if strict else cols[i] >= lit
        else:
            term = (cols[i] > lit) | ((cols[i] == lit) & result)
        result = term
    return result


def lexicographic_less(cols: Sequence, values: Sequence, strict: bool = True) -> Column:
    """``(cols) < (values)`` (or ``<=``) in tuple order, for non-null columns."""
    return ~lexicographic_compare(cols, values, strict=not strict)
