"""Projected stock against a walk through every lot, one after the other."""

import random

import pytest

from stockflow.operators.projection import project_stock
from stockflow.plans import inventory

SCHEMA = "item_id string, inv_bu string, lot_id string, lot_qty_on_hand double, average_item_daily_use double, days_to_expire int"


def projected(spark, rows):
    found = project_stock(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len({tuple(row)[:3] for row in found}) == len(found)
    return {tuple(row)[:3]: tuple(row)[3:] for row in found}


def walked(rows, period):
    """Units used, expired and left for one site, from the time at which each lot is used up or expires."""
    use = sum(row[4] for row in rows) / len(rows)
    start, end, now, used, expired, left = 30 * (period - 1), 30 * period, 0.0, 0.0, 0.0, 0.0
    for _, _, lot, qty, _, day in sorted(rows, key=lambda row: (row[2] == "NONLOT", row[5])):
        day = float("inf") if lot == "NONLOT" else day
        until = min(day, now + qty / use) if use else (day if qty else now)
        rest = qty - (until - now) * use if use else qty
        used += max(0.0, min(until, end) - max(now, start)) * use
        expired += rest if start < day <= end or (day == 0 and period == 1) else 0.0
        left += qty - max(0.0, min(until, end) - now) * use - (rest if day <= end else 0.0)
        now = until if use else 0.0
    return used, expired, left


def test_lots_are_used_in_order_of_expiry(spark):
    rows = [("7", "1", lot, float(qty), 1.0, day) for lot, qty, day in (("C", 30, 50), ("A", 30, 10), ("B", 5, 40))]
    found = projected(spark, rows)
    assert found["7", "1", 1] == (30.0, 20.0, 15.0) and found["7", "1", 2] == (15.0, 0.0, 0.0) and found["7", "1", 6] == (0.0, 0.0, 0.0)


def test_random_sites_match_the_walk(spark):
    draw = random.Random(5)
    sites = {}
    for site in map(str, range(150)):
        use = draw.choice([0.0, 0.25, 1.0, 3.7])
        lots = [(draw.choice(["A", "a", "B", "NONLOT"]), float(draw.choice([0, 0, 5, 30, 200])), draw.choice([0, 1, 30, 31, 60, 90, 179, 180, 181, 900])) for _ in range(draw.randint(1, 7))]
        sites[site] = [("7", site, lot, qty, use * draw.choice([1, 2]), day) for lot, qty, day in lots]
        sites[site] += sites[site][:1] * draw.randint(0, 2)
    found = projected(spark, [row for rows in sites.values() for row in rows])
    assert len(found) == 6 * len(sites)
    for site, rows in sites.items():
        for period in range(1, 7):
            assert found["7", site, period] == pytest.approx(walked(rows, period), abs=1e-5), (site, period, rows)


def test_missing_figures_and_no_rows(spark):
    found = projected(spark, [("7", "1", "A", None, None, 20), ("7", "1", "B", 4.0, None, None)])
    assert [found["7", "1", period] for period in (1, 2)] == [(0.0, 4.0, 0.0), (0.0, 0.0, 0.0)]
    assert not projected(spark, [])


@pytest.mark.parametrize("job", [inventory.stock_projection, inventory.expiry_quantiles])
def test_job_that_goes_through_the_inventory_once_saves_none(spark, small, monkeypatch, job):
    monkeypatch.setattr(inventory, "_WRITTEN", {})
    assert all("_report.parquet" in file for file in job(spark, small).inputFiles())
