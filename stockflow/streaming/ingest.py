"""Continuous ingest of arriving report files into a raw rows table.

Each micro-batch of files is read with :func:`stockflow.sources.report_files.read_reports`
and written to ``<table>/batch_id=<n>`` with ``overwrite``: a batch replayed
after a restart replaces its own output, so no row is lost or doubled.  The
stream's checkpoint records which files were taken, so a restart resumes
where it stopped, and a file arriving late is simply a later batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.sources.report_files import read_reports

INGESTED_COLUMNS = ["file_name", "line_no", "inv_bu", "item_id", "lot_id", "report_date", "lot_qty_on_hand", "bu_qty_on_hand"]


def ingest_batch(files: DataFrame, batch_id: int, table: str, rejected: str) -> None:
    """Read one micro-batch of files and write its rows and its rejected files."""
    rows, checks = read_reports(files)
    rows.write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))
    bad = checks.filter("not ok or size(clashes) > 0").select("file_name", "report_kind", "missing", "clashes")
    bad.write.mode("overwrite").parquet(os.path.join(rejected, f"batch_id={batch_id}"))


def start_ingest(files: DataFrame, table: str, rejected: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start ingesting the streaming DataFrame of files (``file_name``, ``report_kind``, ``content``)."""
    writer = files.writeStream.foreachBatch(lambda df, i: ingest_batch(df, i, table, rejected)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_rows(spark, table: str) -> DataFrame:
    """The raw rows table: every ingested data line, keyed by file and line."""
    return spark.read.parquet(table).select(*INGESTED_COLUMNS)
