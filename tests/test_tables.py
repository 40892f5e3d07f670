"""Whole-table checks on the smallest test tables and the odd ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stockflow.operators import audit
from stockflow.plans import inventory


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_lot_balances_add_up_to_site_balance(spark, folder):
    # Site-level columns may disagree between a site's rows; the rule holds where they agree.
    table = inventory.published_inventory(spark, folder)
    pre = table.filter(
        (F.col("bu_qty_on_hand") > 0) & (F.col("average_item_daily_use") != 0) & F.col("doi_target").isNotNull()
    )
    sums = pre.groupBy("item_id", "inv_bu").agg(
        F.sum("doi_balance").alias("lots"), F.first("bu_doi_balance").alias("site"),
        F.countDistinct("bu_doi_balance").alias("versions"), F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("average_item_daily_use") == 0, 1).otherwise(0)).alias("idle"),
    )
    whole = table.groupBy("item_id", "inv_bu").agg(F.count(F.lit(1)).alias("all_rows"))
    sums = sums.join(whole, ["item_id", "inv_bu"]).filter("versions = 1 AND rows = all_rows")
    assert sums.count() > 0
    assert sums.filter(F.abs(F.col("lots") - F.col("site")) > 1e-6 * F.greatest(F.lit(1.0), F.abs("site"))).count() == 0


def test_prepared_inventory_ignores_partitioning(spark, folder):
    a = inventory.prepared_plan(spark, folder)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = inventory.prepared_plan(spark, folder)
        cols = ["inv_bu", "item_id", "lot_id", "items_to_expire", "doi_balance"]
        assert a.select(cols).exceptAll(b.select(cols)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
