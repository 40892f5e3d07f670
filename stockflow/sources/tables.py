"""Reading the report tables of a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow import columns as K

LOT_REPORT = "lot_report"
NONLOT_REPORT = "nonlot_report"
REPORT_FILES = "report_files"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_lot_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lot-tracked report rows, headers as exported (alias names)."""
    return read_table(spark, folder, LOT_REPORT)


def read_nonlot_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw non-lot report rows, canonical headers, no lot columns."""
    return read_table(spark, folder, NONLOT_REPORT)


def read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV report files, one row per file with its whole text."""
    return read_table(spark, folder, REPORT_FILES)


def folder_state(spark: SparkSession, folder: str) -> tuple:
    """What tells one state of a folder's reports from the next: their files' number, size and last change."""
    files = read_lot_report(spark, folder).select("_metadata").union(read_nonlot_report(spark, folder).select("_metadata"))
    of_file = files.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    last = F.max("file_modification_time").cast("string")
    return (folder, *of_file.agg(F.count("*"), F.sum("file_size"), last).first())


def item_bucket(buckets: int):
    """Hash bucket of the item id, used to lay out written tables by item."""
    return F.pmod(F.xxhash64(F.col(K.ITEM_ID)), F.lit(buckets)).cast("int")
