"""Column functions and operators on small made-up inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from stockflow.functions import canonical_id
from stockflow.functions.dates import parse_month_first
from stockflow.functions.flags import encode_flag
from stockflow.functions.headers import normalize_header, normalize_header_text
from stockflow.operators import schema
from stockflow.operators.cleaning import filter_multi_site
from stockflow.plans.prepare import prepare_inventory
from stockflow.settings import Settings

from reports import empty_nonlot, lot_report


@pytest.mark.parametrize("raw, want", [
    (" BU OH + Transit Days Supply ", "bu_oh_transit_days_supply"),
    ("Can Transfer Inventory?", "can_transfer_inventory"),
    ("Std Price ($)", "std_price_"),
    ("Item ID", "item_id"),
])
def test_header_text_and_column_agree(spark, raw, want):
    assert normalize_header_text(raw) == want
    got = spark.createDataFrame([(raw,)], "h string").select(normalize_header("h")).first()[0]
    assert got == want


def test_canonical_ids(spark):
    rows = [(" 12345.0 ",), ("012345",), ("12345",), ("AB-7",), ("12.5",)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(canonical_id("v")).collect()]
    assert got == ["12345", "12345", "12345", "AB-7", "12.5"]


def test_month_first_dates(spark):
    rows = [("3/2/2026",), ("03/02/26",), ("2026-03-02",), ("3/2/2026 0:00",), ("00/00/0000",), ("#N/A",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(parse_month_first("v")).collect()]
    march = dt.date(2026, 3, 2)
    assert got == [march, march, march, march, None, None, None, None]


def test_flags(spark):
    rows = [("Yes",), ("Y",), ("No",), ("N",), ("yes",), (None,), ("TBD",)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(encode_flag("v")).collect()]
    assert got == [1, 1, 0, 0, 0, 0, 0]


def test_aliases_only_where_canonical_is_absent(spark):
    df = spark.createDataFrame([(1.0, 2.0, "7")], "std_price double, price double, inv_item_id string")
    out = schema.resolve_aliases(df)
    assert out.columns == ["std_price", "price", "item_id"]


def test_missing_required_columns_are_named(spark):
    df = spark.createDataFrame([("1", "2")], "inv_bu string, item_id string")
    with pytest.raises(schema.MissingColumnsError) as err:
        schema.require_columns(df)
    assert "doi_target" in err.value.missing


def test_expiry_order_case(spark):
    # One site, use 1, target 30; a second site keeps the item multi-site.
    lot = lot_report(spark, [("1", "A", 30, 10, 1), ("1", "B", 5, 40, 1), ("1", "C", 30, 50, 1), ("2", "D", 1, 400, 1)])
    rows = {r.lot_id: r for r in prepare_inventory(lot, empty_nonlot(spark)).filter("inv_bu = '1'").collect()}
    assert {k: v.items_to_expire for k, v in rows.items()} == {"A": 20.0, "B": 0.0, "C": 15.0}
    assert rows["A"].bu_doi_balance == pytest.approx(35.0)
    assert rows["A"].doi_balance == pytest.approx(16.153846, abs=1e-6)
    assert rows["B"].doi_balance == pytest.approx(2.692308, abs=1e-6)


def test_expiry_running_max_option(spark):
    lot = lot_report(spark, [("1", "A", 30, 10, 1), ("1", "B", 5, 40, 1), ("1", "C", 30, 50, 1), ("2", "D", 1, 400, 1)])
    out = prepare_inventory(lot, empty_nonlot(spark), Settings(expiry_running_max=True)).filter("inv_bu = '1'")
    assert {r.lot_id: r.items_to_expire for r in out.collect()} == {"A": 20.0, "B": 0.0, "C": 0.0}


def _status_rows(spark, flags):
    rows = [("1000", "1", lot, flag, dt.date(2021, 2, 19)) for lot, flag in flags]
    return spark.createDataFrame(
        rows, "inv_bu string, item_id string, lot_id string, bu_item_last_lot_depleted string, date_lot_added_to_bu_inv date"
    )


def test_large_inventories_are_shuffled_once(spark):
    # Without broadcast joins, as on large tables: the rows, the sites of each item, and these again to join them.
    rows = lot_report(spark, [("1", "A", 10, 9, 1), ("2", "B", 10, 9, 1)])
    options = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        plan = prepare_inventory(rows, empty_nonlot(spark))._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert plan.count("+- Exchange hashpartitioning") <= 3, plan


def test_rows_without_a_site_stay_with_their_item(spark):
    rows = [("7", "1"), ("7", "2"), ("7", None), ("8", "1"), ("8", None)]
    kept = filter_multi_site(spark.createDataFrame(rows, "item_id string, inv_bu string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([("7", "1", 2), ("7", "2", 2), ("7", None, 2)], key=str)
