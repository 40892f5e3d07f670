"""Column names and the shape of a report: headers, aliases, defaults, unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow import columns as K
from stockflow.functions.headers import normalize_header_text


class MissingColumnsError(ValueError):
    """A report lacks required columns; ``missing`` names them in order."""

    def __init__(self, missing, where: str = "report"):
        self.missing = sorted(missing)
        super().__init__(f"{where} lacks required columns: {', '.join(self.missing)}")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its snake_case form; two columns ending alike is an error."""
    names = [normalize_header_text(c) for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"headers clash after cleaning: {', '.join(dupes)}")
    return df.toDF(*names)


def alias_renames(names: list[str], aliases: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Old-to-new renames that give canonical names to alias columns.

    An alias is renamed only where the canonical name is absent; two aliases
    of one canonical name would clash and are rejected.
    """
    aliases = K.ALIASES if aliases is None else aliases
    present = set(names)
    renames: dict[str, str] = {}
    for canonical, options in aliases.items():
        if canonical in present:
            continue
        found = [n for n in options if n in present]
        if len(found) > 1:
            raise ValueError(f"aliases {found} all name {canonical}")
        if found:
            renames[found[0]] = canonical
    return renames


def resolve_aliases(df: DataFrame, aliases: dict[str, list[str]] | None = None) -> DataFrame:
    """Give alias columns their canonical names where the canonical column is absent."""
    renames = alias_renames(df.columns, aliases)
    return df.withColumnsRenamed(renames) if renames else df


def missing_required(names: list[str]) -> list[str]:
    """Required names absent from ``names``, in ascending order."""
    present = set(names)
    need = list(K.REQUIRED)
    if "lot_id" in present:
        need += K.LOT_REQUIRED
    return sorted(n for n in need if n not in present)


def default_columns(df: DataFrame, default_min_shipment: float = K.DEFAULT_MIN_SHIPMENT) -> DataFrame:
    """Add defaults for absent columns; a present column is never overwritten.

    expire_date gets 2199-12-01 (as ISO text, like the other raw dates),
    min_shipment_value the default minimum, and a report without lot ids gets
    lot_id NONLOT with its site quantity as lot quantity.
    """
    add: dict[str, Column] = {}
    if "expire_date" not in df.columns:
        add["expire_date"] = F.lit(K.DEFAULT_EXPIRY.isoformat())
    if "min_shipment_value" not in df.columns:
        add["min_shipment_value"] = F.lit(float(default_min_shipment))
    if "lot_id" not in df.columns:
        add["lot_id"] = F.lit(K.NONLOT)
        if "lot_qty_on_hand" not in df.columns:
            add["lot_qty_on_hand"] = F.col("bu_qty_on_hand").cast("double")
    return df.withColumns(add) if add else df


def require_columns(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Project the report columns, or fail naming every missing required one."""
    missing = missing_required(df.columns)
    if missing:
        raise MissingColumnsError(missing)
    names = K.REPORT_COLUMNS if names is None else names
    return df.select(*names)


def _typed(df: DataFrame) -> DataFrame:
    """Numbers as doubles (unparseable text null), everything else as text."""
    exprs = []
    for c in df.columns:
        if c in K.DOUBLE_COLUMNS:
            exprs.append(F.expr(f"try_cast(`{c}` as double)").alias(c))
        else:
            exprs.append(F.col(c).cast("string").alias(c))
    return df.select(*exprs)


def normalize_report(df: DataFrame, non_lot: bool, default_min_shipment: float = K.DEFAULT_MIN_SHIPMENT) -> DataFrame:
    """Bring one raw report to the 31 canonical columns plus ``flag_non_lot``.

    Headers are cleaned, aliases resolved, defaults supplied and required
    columns checked.  Non-lot reports get lot NONLOT, their site quantity as
    lot quantity and expiry 2100-01-01.  Dates stay text; values are unchanged.
    """
    out = resolve_aliases(normalize_headers(df))
    out = default_columns(out, default_min_shipment)
    out = _typed(require_columns(out))
    if non_lot:
        out = out.withColumns({
            "lot_id": F.lit(K.NONLOT),
            "lot_qty_on_hand": F.col("bu_qty_on_hand"),
            "expire_date": F.lit(K.NONLOT_EXPIRY.isoformat()),
        })
    return out.withColumn(K.FLAG_NON_LOT, F.lit(bool(non_lot)))


def union_reports(*frames: DataFrame) -> DataFrame:
    """UNION ALL of any number of tables aligned by name; missing columns are null."""
    if not frames:
        raise ValueError("union_reports needs at least one table")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def add_column(df: DataFrame, name: str, value) -> DataFrame:
    """Add ``name`` holding a constant, or a copy of the column a string value names.

    Refuses to replace an existing column.
    """
    if name in df.columns:
        raise ValueError(f"column {name} already exists")
    if isinstance(value, str) and value in df.columns:
        return df.withColumn(name, F.col(value))
    if isinstance(value, Column):
        return df.withColumn(name, value)
    return df.withColumn(name, F.lit(value))


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename ``old`` to ``new``; ``old`` must exist and ``new`` must be free."""
    if old not in df.columns:
        raise ValueError(f"column {old} does not exist")
    if new in df.columns:
        raise ValueError(f"column {new} already exists")
    return df.withColumnRenamed(old, new)


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """Drop ``name``; fails if absent."""
    if name not in df.columns:
        raise ValueError(f"column {name} does not exist")
    return df.drop(name)
