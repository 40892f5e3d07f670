"""A running view of expiring units and value per item and site as lot report rows arrive.

Expiring units of a lot depend on every lot of its site and on which sites
list the item, so each micro-batch recomputes the items it touches from all
rows seen so far:

1. the batch's raw rows are stored under ``rows/batch_id=<n>``;
2. the items it touches are stored under ``touched/batch_id=<n>``;
3. those items are prepared again from all stored lot rows and the whole
   non-lot report, and their expiring units land in ``view/batch_id=<n>``.

Every write of a batch overwrites that batch's own folder, so a replayed
batch after a restart gives the same state.  The current view takes, for
each item, the rows of the latest batch that touched it; earlier outputs of
the item are revised, and an item that no longer expires drops out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow import columns as K
from stockflow.functions import canonical_id
from stockflow.operators.aggregates import expiring_value_by_site
from stockflow.plans.prepare import prepare_inventory

VIEW_COLUMNS = ["item_id", "inv_bu", "units_to_expire", "value_to_expire"]


def _item_of(raw_item: str):
    return canonical_id(F.col(raw_item)).alias(K.ITEM_ID)


def watch_batch(batch: DataFrame, batch_id: int, nonlot: DataFrame, state: str) -> None:
    """Store one batch of lot rows and recompute the view of the items it touches."""
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(os.path.join(state, "rows", f"batch_id={batch_id}"))
    touched = batch.select(_item_of("inv_item_id")).distinct()
    touched.write.mode("overwrite").parquet(os.path.join(state, "touched", f"batch_id={batch_id}"))
    touched = spark.read.parquet(os.path.join(state, "touched", f"batch_id={batch_id}"))
    rows = spark.read.schema(batch.schema).parquet(os.path.join(state, "rows", "batch_id=*"))
    lot = rows.join(touched, canonical_id(rows["inv_item_id"]) == touched[K.ITEM_ID], "left_semi")
    non = nonlot.join(touched, canonical_id(nonlot[K.ITEM_ID]) == touched[K.ITEM_ID], "left_semi")
    view = expiring_value_by_site(prepare_inventory(lot, non))
    view.write.mode("overwrite").parquet(os.path.join(state, "view", f"batch_id={batch_id}"))


def start_watch(lot_stream: DataFrame, nonlot: DataFrame, state: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the view over a stream of raw lot report rows and the whole non-lot report."""
    writer = lot_stream.writeStream.foreachBatch(lambda df, i: watch_batch(df, i, nonlot, state)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


TOUCHED_SCHEMA = "item_id string, batch_id bigint"
VIEW_SCHEMA = "item_id string, inv_bu string, units_to_expire double, value_to_expire double, batch_id bigint"


def current_view(spark: SparkSession, state: str) -> DataFrame:
    """Each item's rows from the latest batch that recomputed it."""
    touched = spark.read.schema(TOUCHED_SCHEMA).parquet(os.path.join(state, "touched"))
    latest = touched.groupBy(K.ITEM_ID).agg(F.max("batch_id").alias("batch_id"))
    view = spark.read.schema(VIEW_SCHEMA).parquet(os.path.join(state, "view"))
    return view.join(latest, [K.ITEM_ID, "batch_id"], "left_semi").select(*VIEW_COLUMNS)
