"""SQL texts that state what some jobs return, for checking them on DuckDB.

Each ``stockflow/plans/sql/<name>.sql`` is a standalone query over the raw
tables registered as views under their table names (``lot_report``,
``nonlot_report``, ``report_files``).
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def sql_text(name: str) -> str:
    """The text of ``sql/<name>.sql``, with shared fragments (``-- include: <name>``) expanded."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    out = []
    for line in text.splitlines():
        if line.startswith("-- include: "):
            out.append(sql_text(line.split(":", 1)[1].strip()))
        else:
            out.append(line)
    return "\n".join(out)


def available() -> list[str]:
    """Names of the SQL files, without the fragments (names starting with ``_``)."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))
