"""Jobs over successive reports on small made-up inputs, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockflow.operators import history
from stockflow.plans.inventory import expiring_trend, forecast_check, moved_lots, pick_list, real_use
from stockflow.plans.stages import backfilled_attributes

from reports import empty_nonlot, lot_report

JAN, FEB, MAR = dt.date(2026, 1, 5), dt.date(2026, 2, 2), dt.date(2026, 3, 2)


def on(report, date, **changes):
    return report.withColumns({"query_date": F.lit(f"{date.month}/{date.day}/{date.year}"), **changes})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Lots (site, lot, units, days to expiry from 2 March, daily use) of item 77 on three dates; site 2 leaves prices out in March."""
    path = str(tmp_path_factory.mktemp("reports"))
    jan = lot_report(spark, [("1", "A", 100, 90, 1), ("1", "a", 10, 90, 1), ("2", "B", 50, -40, 1), ("2", "B", 50, -40, 1)], price=4.0)
    feb = lot_report(spark, [("1", "A", 72, 90, 2), ("2", "B", 30, -40, 1), ("2", "C", 40, -10, 1), ("2", "D", 8, 60, 1)], price=6.0)
    mar = lot_report(spark, [("1", "A", 30, 90, 3), ("3", "A", 40, 90, 1), ("2", "C", 25, -10, 1), ("2", "D", 9, 60, 1)])
    on(jan, JAN).union(on(feb, FEB)).write.parquet(f"{path}/lot_history.parquet")
    on(mar, MAR, std_price=F.expr("if(business_unit = '2', null, std_price)")).write.parquet(f"{path}/lot_report.parquet")
    for name in ("nonlot_report", "nonlot_history"):
        empty_nonlot(spark).write.parquet(f"{path}/{name}.parquet")
    return path


def test_real_use(spark, folder):
    # January to February: A lost 28 units and a 10, B expires before February. Later C expires before March, D grew.
    found = {(r.inv_bu, r.report_date): (r.used_units, r.observed_use, r.reported_use) for r in real_use(spark, folder).collect()}
    assert found == {("1", FEB): (38.0, 38 / 28, 2.0), ("1", MAR): (42.0, 1.5, 3.0), ("2", MAR): (0.0, 0.0, 1.0)}


def test_moved_lots(spark, folder):
    found = moved_lots(spark, folder).collect()
    assert [tuple(row) for row in found] == [("77", "A", "1", "3", MAR, 40.0, 42.0, 1)]


def test_moved_lots_go_through_the_reports_once_a_side(spark, folder):
    # Senders and receivers each read both reports for the stock, and both again for the dates.
    plan = moved_lots(spark, folder)._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() <= 8


def test_forecast_check(spark, folder):
    # In January both rows of B expire on 21 January after 16 units are used; in February C expires on 20 February.
    found = {row.report_date: tuple(row)[1:] for row in forecast_check(spark, folder).collect()}
    assert found == {JAN: (FEB, "77", 1, 84.0, 30.0), FEB: (MAR, "77", 1, 22.0, 25.0)}


def test_dates_are_prepared_apart(spark, folder):
    found = {row.report_date: row for row in expiring_trend(spark, folder).collect()}
    assert found[JAN].value_to_expire == 84 * 4 and found[FEB].previous_value == 84 * 4
    assert found[MAR].previous_value == found[FEB].value_to_expire


def test_missing_prices_come_from_the_last_report_that_has_them(spark, folder):
    found = {(row.inv_bu, row.lot_id): (row.price, row.filled) for row in backfilled_attributes(spark, folder).collect()}
    assert found == {("1", "A"): (10.0, 0), ("3", "A"): (10.0, 0), ("2", "C"): (6.0, 1), ("2", "D"): (6.0, 1)}


def test_earlier_figures_skip_dates_that_state_none(spark):
    rows = spark.createDataFrame(
        [("1", "7", JAN, 4.0), ("1", "7", JAN, 6.0), ("1", "7", FEB, None), ("1", "7", MAR, 9.0), ("1", "7", None, 1.0), ("2", "7", MAR, 9.0)],
        "inv_bu string, item_id string, report_date date, price double",
    )
    found = history.earlier_figures(rows, {"price": (F.avg, "last_price")}).collect()
    assert {(row.inv_bu, row.report_date): row.last_price for row in found} == {
        ("1", JAN): None, ("1", FEB): 5.0, ("1", MAR): 5.0, ("2", MAR): None,
    }


def test_pick_order_has_a_place_for_every_lot(spark, folder, tmp_path):
    rows = [("1", "b", 5, 20, 1), ("1", "B", 5, 20, 1), ("1", "B", 5, 20, 1), ("1", "C", 9, 10, 1), ("1", "D", 0, 5, 1), ("2", "D", 1, 5, 1)]
    lot_report(spark, rows).write.parquet(str(tmp_path / "lot_report.parquet"))
    empty_nonlot(spark).write.parquet(str(tmp_path / "nonlot_report.parquet"))
    found = pick_list(spark, str(tmp_path)).orderBy("inv_bu", "pick_order").collect()
    assert [(row.inv_bu, row.pick_order, row.lot_id) for row in found] == [("1", 1, "C"), ("1", 2, "B"), ("1", 3, "B"), ("1", 4, "b"), ("2", 1, "D")]
