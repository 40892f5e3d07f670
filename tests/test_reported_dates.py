"""Small made-up inputs with results worked out by hand: date forms, balances and the trend of expiring value."""

import datetime as dt

from pyspark.sql import functions as F

from stockflow.functions.dates import parse_month_first
from stockflow.operators.metrics import inventory_balance
from stockflow.plans.inventory import expiring_trend


def test_only_listed_date_forms_parse(spark):
    rows = [("3/2/2026", True), ("03/02/26", True), ("2026-03-02", True), ("3/2/26", False), ("2026-3-2", False), ("TBD", False)]
    parsed = spark.createDataFrame(rows, "text string, good boolean").withColumn("day", parse_month_first("text"))
    assert all((row.day == dt.date(2026, 3, 2)) == row.good for row in parsed.collect())


def test_a_date_takes_two_passes_over_its_text(spark):
    assert str(parse_month_first("text")).count("regexp") <= 2
    rows = spark.createDataFrame([("3/2/2026 0:00",), ("03/02/26 10:11:12.5 PM",), ("2026-03-02 1:02",)], "text string")
    assert {row.day for row in rows.select(parse_month_first("text").alias("day")).collect()} == {dt.date(2026, 3, 2)}


def test_balance_without_target_is_null_even_without_stock(spark):
    rows = spark.createDataFrame([(0.0, 0.0, None, 1.0), (0.0, 0.0, 30.0, 1.0)], "bu_qty_on_hand double, lot_qty_on_hand double, doi_target double, average_item_daily_use double")
    assert sorted(inventory_balance(rows).select(F.col("doi_balance").isNull(), "bu_doi_balance").collect()) == [(False, -30.0), (True, None)]


def test_expiring_trend_follows_dates(spark, small):
    rows = expiring_trend(spark, small).collect()
    assert len({(r.report_date, r.item_id) for r in rows}) == len(rows) > 0
    last = {}
    for row in sorted(rows, key=lambda r: (r.item_id, r.report_date)):
        assert row.previous_value == last.get(row.item_id)
        last[row.item_id] = row.value_to_expire
    assert len({r.report_date for r in rows}) == 3
