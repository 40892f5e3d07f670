"""Month-first date parsing that never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time of day after the date, which is ignored.
_TIME = r"(?:\s+[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?(?:\s*[AaPp][Mm])?)?$"
# YYYY-MM-DD, M/D/YYYY and MM/DD/YY; the last branch takes any other text, so that one pass settles each date.
_FORMS = (
    r"^(?:(?:([0-9]{4})-([0-9]{2})-([0-9]{2})|([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})|([0-9]{2})/([0-9]{2})/([0-9]{2}))"
    + _TIME + r"|(?s:.*))"
)


def parse_month_first(col: Column | str) -> Column:
    """Parse report dates written month first; anything else gives null.

    Accepted: ``M/D/YYYY``, ``MM/DD/YYYY``, ``MM/DD/YY`` (year 2000 + YY),
    ``YYYY-MM-DD``, each optionally followed by a time of day.  Impossible
    dates such as ``00/00/0000`` give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    # Groups that took no part are empty, so other text becomes "--", which is no date.
    parts = F.regexp_replace(F.trim(c.cast("string")), _FORMS, "$1$6$9-$2$4$7-$3$5$8")
    return F.regexp_replace(parts, "^([0-9]{2})-", "20$1-").try_cast("date")
