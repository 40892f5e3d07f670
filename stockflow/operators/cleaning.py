"""Cleaning of the stacked reports: ids, flags, dates, defaults and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow import columns as K
from stockflow.functions import canonical_id, clean_double, encode_flag, parse_month_first


def canonical_ids(df: DataFrame) -> DataFrame:
    """One text form per site and item id, so ``12345.0`` and ``12345`` name one site."""
    return df.withColumns({K.INV_BU: canonical_id(K.INV_BU), K.ITEM_ID: canonical_id(K.ITEM_ID)})


def encode_flags(df: DataFrame, names=(K.CAN_SEND, K.CAN_RECEIVE)) -> DataFrame:
    """Permission flags as 1 (``Yes``/``Y``) or 0 (anything else, null included)."""
    return df.withColumns({c: encode_flag(c) for c in names})


def parse_dates(df: DataFrame, names=tuple(K.DATE_COLUMNS)) -> DataFrame:
    """Parse the report, expiry and arrival dates from month-first text."""
    return df.withColumns({c: parse_month_first(c) for c in names if c in df.columns})


def nan_to_null(df: DataFrame, names=tuple(K.DOUBLE_COLUMNS)) -> DataFrame:
    """NaN and infinities become null in the numeric columns."""
    return df.withColumns({c: clean_double(c) for c in names if c in df.columns})


def fill_defaults(df: DataFrame) -> DataFrame:
    """The job's defaults for missing values.

    Null lot id: NULL_LOT.  Null quantities, use, price and flags: 0.  Null
    expiry (also text that failed to parse): 2199-12-01.  NaN counts as null.
    """
    df = nan_to_null(df)
    zero = F.lit(0.0)
    return df.withColumns({
        K.LOT_ID: F.coalesce(F.col(K.LOT_ID), F.lit(K.NULL_LOT)),
        K.SITE_QTY: F.coalesce(F.col(K.SITE_QTY), zero),
        K.LOT_QTY: F.coalesce(F.col(K.LOT_QTY), zero),
        K.USE: F.coalesce(F.col(K.USE), zero),
        K.PRICE: F.coalesce(F.col(K.PRICE), zero),
        K.CAN_SEND: F.coalesce(F.col(K.CAN_SEND), F.lit(0)).cast("int"),
        K.CAN_RECEIVE: F.coalesce(F.col(K.CAN_RECEIVE), F.lit(0)).cast("int"),
        K.EXPIRE_DATE: F.coalesce(F.col(K.EXPIRE_DATE), F.lit(K.DEFAULT_EXPIRY)),
    })


def impute(df: DataFrame, column: str, value, flag: str | None = None) -> DataFrame:
    """Fill nulls (and NaN) of ``column`` with a constant, the column mean or another column.

    ``value`` is a number, the text ``'mean'``, or the name of a column.  The
    mean is one global aggregate joined back as a single row, so the table is
    scanned twice but never collected.  ``flag`` names an optional boolean
    column marking the filled rows.
    """
    cleaned = clean_double(column)
    if isinstance(value, str) and value == "mean":
        mean = df.agg(F.avg(clean_double(column)).alias("_fill_mean"))
        out = df.crossJoin(F.broadcast(mean))
        fill = F.col("_fill_mean")
    elif isinstance(value, str):
        out, fill = df, F.col(value)
    else:
        out, fill = df, F.lit(value)
    if flag:
        out = out.withColumn(flag, cleaned.isNull() & fill.isNotNull())
    out = out.withColumn(column, F.coalesce(cleaned, fill.cast("double")))
    return out.drop("_fill_mean") if "_fill_mean" in out.columns else out


def backfill_attributes(df: DataFrame, suffix: str = "_backup", use_column: str = "real_avg_consumption") -> DataFrame:
    """After an outer join with a previous run, fill price, flags and target from ``<name>_backup``.

    Daily use is filled from ``use_column``.  Backup columns are dropped.
    """
    fills = {}
    for c in (K.PRICE, K.CAN_SEND, K.CAN_RECEIVE, K.DOI_TARGET):
        if c in df.columns and f"{c}{suffix}" in df.columns:
            fills[c] = F.coalesce(F.col(c), F.col(f"{c}{suffix}"))
    if K.USE in df.columns and use_column in df.columns:
        fills[K.USE] = F.coalesce(F.col(K.USE), F.col(use_column))
    out = df.withColumns(fills) if fills else df
    return out.drop(*[c for c in out.columns if c.endswith(suffix)])


def replace_where(df: DataFrame, column: str, value, target: str, new_value) -> DataFrame:
    """Where ``column`` equals ``value`` exactly, set ``target`` to ``new_value``."""
    hit = F.coalesce(F.col(column) == F.lit(value), F.lit(False))
    return df.withColumn(target, F.when(hit, F.lit(new_value)).otherwise(F.col(target)))


def filter_tradable(df: DataFrame, keep_send_only: bool = False) -> DataFrame:
    """Keep rows with a positive price at sites allowed to receive.

    The send flag is not tested, so send-only sites are dropped unless
    ``keep_send_only`` is set.  A NaN price counts as 0.
    """
    priced = F.coalesce(clean_double(K.PRICE), F.lit(0.0)) > 0
    may = F.col(K.CAN_RECEIVE) == 1
    if keep_send_only:
        may = may | (F.col(K.CAN_SEND) == 1)
    return df.filter(priced & may)


def sites_per_item(df: DataFrame) -> DataFrame:
    """One row per item: the number of distinct sites listing it, stock or not."""
    return df.groupBy(K.ITEM_ID).agg(F.countDistinct(K.INV_BU).cast("int").alias("how_many_bu"))


def filter_multi_site(df: DataFrame, min_sites: int = 2) -> DataFrame:
    """Keep items listed at two or more sites, adding ``how_many_bu``.

    The count is joined back on item and site. That deals a popular item's rows out to many
    tasks, and the metrics, which compare rows of one item at one site, need no further shuffle.
    """
    sites = df.groupBy(K.ITEM_ID).agg(F.collect_set(F.struct(K.INV_BU)).alias("_sites"))
    sites = sites.withColumn("how_many_bu", F.size(F.expr(f"filter(_sites, site -> site.{K.INV_BU} is not null)")))
    sites = sites.filter(F.col("how_many_bu") >= min_sites).select(K.ITEM_ID, F.inline("_sites"), "how_many_bu")
    # Rows without a site match no site, so they take the count from their item.
    unnamed = sites.filter(F.col(K.INV_BU).isNull()).select(K.ITEM_ID, F.col("how_many_bu").alias("_others"))
    out = df.join(sites, [K.ITEM_ID, K.INV_BU], "left").join(F.broadcast(unnamed), K.ITEM_ID, "left")
    count = F.coalesce("how_many_bu", F.when(F.col(K.INV_BU).isNull(), F.col("_others")))
    return out.withColumn("how_many_bu", count).filter(F.col("how_many_bu").isNotNull()).drop("_others")


def zero_expired(df: DataFrame) -> DataFrame:
    """Lots that expired strictly before the report date keep their row with quantity 0."""
    expired = F.coalesce(F.col(K.EXPIRE_DATE) < F.col(K.REPORT_DATE), F.lit(False))
    return df.withColumns({
        "expired": expired,
        K.LOT_QTY: F.when(expired, F.lit(0.0)).otherwise(F.col(K.LOT_QTY)),
    })


def clean_inventory(stacked: DataFrame, keep_send_only: bool = False) -> DataFrame:
    """The cleaning chain on stacked reports, in order: ids, flags, dates, defaults,
    tradable filter, multi-site filter and expired stock."""
    out = canonical_ids(stacked)
    out = encode_flags(out)
    out = parse_dates(out)
    out = fill_defaults(out)
    out = filter_tradable(out, keep_send_only)
    out = filter_multi_site(out)
    return zero_expired(out)
