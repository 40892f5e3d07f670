"""Permission flags written as Yes/No."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag texts that mean yes and no.  Case and blanks matter.
YES = ["Yes", "Y"]
NO = ["No", "N"]


def encode_flag(col: Column | str) -> Column:
    """``Yes``/``Y`` give 1; ``No``/``N``, null and any other text give 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.cast("string").isin(YES), F.lit(1)).otherwise(F.lit(0)).cast("int")


def is_known_flag(col: Column | str) -> Column:
    """True for one of the four accepted flag texts; false for null or other text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string").isin(YES + NO), F.lit(False))
