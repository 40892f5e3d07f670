"""Data-quality jobs over the raw reports: quarantine, counts and repeated rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import quality, schema
from stockflow.session import run_dir
from stockflow.sources.tables import read_lot_report, read_nonlot_report


def _sources(spark: SparkSession, folder: str) -> list[tuple[str, DataFrame]]:
    return [
        ("lot", schema.normalize_report(read_lot_report(spark, folder), non_lot=False)),
        ("nonlot", schema.normalize_report(read_nonlot_report(spark, folder), non_lot=True)),
    ]


def quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rows whose dates, price, lot or flags cannot be trusted, one row per problem.

    Writes the quarantine and the clean rows (unchanged) under ``out``.
    """
    path = out or run_dir(spark, "validate")
    bad_parts, clean_parts = [], []
    for source, rows in _sources(spark, folder):
        clean, bad = quality.split_valid_rows(rows, source)
        bad_parts.append(bad)
        clean_parts.append(clean)
    bad = schema.union_reports(*bad_parts)
    bad.write.parquet(os.path.join(path, "quarantine"))
    schema.union_reports(*clean_parts).write.parquet(os.path.join(path, "clean_rows"))
    return bad


def counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per report: rows, values to be filled, bad dates and expired rows; written for the run."""
    table = schema.union_reports(*[quality.quality_counts(rows, source) for source, rows in _sources(spark, folder)])
    path = out or os.path.join(run_dir(spark, "quality"), "quality_counts")
    table.write.parquet(path)
    return spark.read.parquet(path)


def repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical raw rows that the reports carry more than once."""
    lot = quality.repeated_rows(read_lot_report(spark, folder), "lot", "business_unit", "inv_item_id", "lot_id")
    nonlot = quality.repeated_rows(read_nonlot_report(spark, folder), "nonlot", "inv_bu", "item_id", None)
    return lot.unionByName(nonlot)
