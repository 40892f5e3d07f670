"""Report header cleaning: display names to snake_case column names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from a header.
DELETED = "()$/?"


def normalize_header_text(name: str) -> str:
    """Trim, lower-case, blanks to ``_``, delete ``( ) $ / ?``, ``+`` to ``_``, squeeze ``_`` runs."""
    s = name.strip().lower().replace(" ", "_")
    s = re.sub(r"[()$/?]", "", s)
    s = s.replace("+", "_")
    return re.sub(r"_+", "_", s)


def normalize_header(col: Column | str) -> Column:
    """The same cleaning as :func:`normalize_header_text`, as a column expression."""
    c = F.col(col) if isinstance(col, str) else col
    s = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    s = F.regexp_replace(s, " ", "_")
    s = F.regexp_replace(s, r"[()$/?]", "")
    s = F.regexp_replace(s, r"\+", "_")
    return F.regexp_replace(s, "_+", "_")
