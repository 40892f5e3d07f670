"""Canonical text form of site and item ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An id that is a decimal number with a whole value: digits, of which the leading
# zeros don't count, then an optional point followed only by zeros.
_WHOLE = r"^\+?0*([0-9]+)(\.0*)?$"


def canonical_id(col: Column | str) -> Column:
    """Trim an id; a whole decimal number becomes plain digits (``012345.0`` -> ``12345``).

    Other text is kept as trimmed, case included.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return F.when(t.rlike(_WHOLE), F.regexp_extract(t, _WHOLE, 1)).otherwise(t)
