"""Worked allocation cases, and plans of small random networks compared with the best by trying all."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict
from functools import reduce

import pytest
from pyspark.sql import functions as F

from stockflow.operators import allocation, network
from stockflow.plans.prepare import prepare_inventory
from stockflow.session import StepLog
from stockflow.settings import Settings

from reports import empty_lot, empty_nonlot, lot_report, nonlot_report


def _plan(spark, lot, nonlot, objective="both"):
    net = allocation.Network(prepare_inventory(lot, nonlot), Settings(objective=objective))
    plans = allocation.planned(net)
    lanes = {
        (r.sender_bu, r.lot_id, r.receiver_bu): r.qty
        for r in allocation.plan_lanes(plans).collect()
    }
    status = {r.item_id: r for r in allocation.plan_status(plans).collect()}
    return lanes, status, net


def test_g1_nonlot_surplus(spark):
    nonlot = nonlot_report(spark, [("1", 100, 1), ("2", 10, 1), ("3", 27, 1), ("4", 0, 1)])
    lanes, status, _ = _plan(spark, empty_lot(spark), nonlot)
    assert lanes == {("1", "NONLOT", "2"): 20, ("1", "NONLOT", "4"): 30}
    assert status["88"].mode == "surplus" and status["88"].status == "optimal"


def test_g2_shelf_life_binds(spark):
    lot = lot_report(spark, [("1", "A", 40, 20, 0), ("2", "B", 15, 100, 1)], target=10)
    lanes, status, _ = _plan(spark, lot, empty_nonlot(spark))
    assert lanes == {("1", "A", "2"): 18}
    assert status["77"].mode == "expire"


def test_g3_expiring_first(spark):
    lot = lot_report(spark, [("1", "A", 10, 60, 0), ("2", "B", 100, 300, 1), ("3", "B", 35, 300, 2)])
    lanes, status, _ = _plan(spark, lot, empty_nonlot(spark))
    assert lanes == {("1", "A", "3"): 10, ("2", "B", "3"): 15}
    assert status["77"].score == 125 and status["77"].status == "optimal"


def test_g4_own_expiring_lot_at_receiver(spark):
    lot = lot_report(spark, [("1", "A", 40, 20, 1), ("2", "B", 15, 100, 1)], target=10)
    lanes, _, _ = _plan(spark, lot, empty_nonlot(spark))
    assert lanes == {("1", "A", "2"): 18}


def test_other_order_avoids_a_rest_below_the_minimum(spark):
    nonlot = nonlot_report(spark, [("1", 40, 1), ("2", 23, 1), ("3", 25, 1)])
    lanes, status, _ = _plan(spark, empty_lot(spark), nonlot)
    assert lanes == {("1", "NONLOT", "2"): 5, ("1", "NONLOT", "3"): 5}
    assert status["88"].units_moved == 10 and status["88"].status == "optimal"


def test_plan_repeats_with_other_partitioning(spark):
    nonlot = nonlot_report(spark, [("1", 40, 1), ("2", 23, 1), ("3", 25, 1), ("4", 90, 1), ("5", 5, 1)])
    first, _, _ = _plan(spark, empty_lot(spark), nonlot)
    second, _, _ = _plan(spark, empty_lot(spark), nonlot.repartition(5))
    assert first == second


def test_largest_minimum_equals_that_of_all_lanes(spark):
    nonlot = nonlot_report(spark, [("1", 40, 1), ("2", 23, 1), ("3", 25, 1), ("4", 90, 1)])
    net = allocation.Network(prepare_inventory(empty_lot(spark), nonlot), Settings())
    values = F.col("inv_bu").cast("double")
    caps, needs = net.caps.withColumn("min_shipment_value", values * 10), net.needs.withColumn("price", 9 - values * 2)
    every = network.lanes_with_terms(caps, needs, net.eligible).agg(F.max("lo")).first()[0]
    found = network.largest_minimum(caps, needs).collect()
    assert [row.max_lo for row in found] == [every]


def test_stopped_run_goes_on_after_its_finished_rounds(spark, tmp_path, monkeypatch):
    nonlot = nonlot_report(spark, [("1", 40, 1), ("2", 23, 1), ("3", 25, 1)])
    net = allocation.Network(prepare_inventory(empty_lot(spark), nonlot), Settings(plan_orders=2, search_orders=0))
    write, written = StepLog._write, []

    def stops_at_fourth(log, df, path):
        if len(written) == 3:
            raise InterruptedError
        written.append(path)
        write(log, df, path)

    monkeypatch.setattr(StepLog, "_write", stops_at_fourth)
    with pytest.raises(InterruptedError):
        allocation.plan_into(net, str(tmp_path / "plans"))
    monkeypatch.setattr(StepLog, "_write", lambda log, df, path: (written.append(path), write(log, df, path)))
    lanes = allocation.plan_lanes(allocation.plan_into(net, str(tmp_path / "plans"))).collect()
    steps = [path.split("/")[-2] for path in written]
    assert len(steps) > 4 and steps == sorted(set(steps))
    assert {(row.sender_bu, row.receiver_bu): row.qty for row in lanes} == {("1", "2"): 5, ("1", "3"): 5}
    allocation.plan_into(net, str(tmp_path / "plans"))
    assert len(written) == len(steps)


def _breaches(plan: dict, lanes: dict, lots: list, use: dict) -> list:
    """The limits that a plan {(sender, lot, receiver): units} of one item breaks, stated plainly."""
    broken = [lane for lane, units in plan.items() if not max(lanes[lane].lo, 1) <= units <= lanes[lane].hi]
    sent, got = defaultdict(int), defaultdict(int)
    for (sender, lot, receiver), units in plan.items():
        sent[sender, lot] += units
        got[receiver] += units
    broken += [lot for lot in lots if sent[lot.inv_bu, lot.lot_id] > lot.cap]
    broken += [lane for lane in plan if lanes[lane].need is not None and got[lane[2]] > lanes[lane].need]
    for site in got:
        load = received = 0
        for lot in sorted(lots, key=lambda row: (row.days_to_expire or 0, row.inv_bu, row.lot_id)):
            units, own = plan.get((lot.inv_bu, lot.lot_id, site), 0), lot.inv_bu == site
            load += units + (lot.lot_qty_on_hand - sent[lot.inv_bu, lot.lot_id] if own else 0)
            room = use[site] * ((lot.days_to_expire or 0) - (lot.default_shipment_days or 0))
            if lot.lot_id != "NONLOT" and (units or own and received) and load > room + 1e-6:
                broken.append((site, lot.lot_id))
            received += units
    return broken


def _best_score(lanes: dict, lots: list, use: dict, weight: dict) -> int:
    keys = list(lanes)
    choices = [[0, *range(max(lanes[key].lo, 1), lanes[key].hi + 1)] for key in keys]
    plans = ({key: units for key, units in zip(keys, chosen) if units} for chosen in itertools.product(*choices))
    scored = sorted(((sum(weight[key] * units for key, units in plan.items()), plan) for plan in plans), key=lambda row: -row[0])
    return next(score for score, plan in scored if not _breaches(plan, lanes, lots, use))


def test_plans_of_random_items_are_legal_and_best_where_they_say_so(spark):
    pick = random.Random(5)
    reports_ = []
    for item in range(24):
        rows = [(str(site), lot, pick.randint(0, 25), pick.randint(5, 70), pick.choice([0, 0.3, 0.5, 1])) for site in range(1, 5) for lot in "AB"[: pick.randint(1, 2)]]
        # A site uses the same amount of an item whichever lot it takes.
        daily = {site: use for site, _, _, _, use in rows}
        rows = [(site, lot, units, days, daily[site]) for site, lot, units, days, _ in rows]
        reports_.append(lot_report(spark, rows, item=str(100 + item), target=pick.choice([10, 30]), price=pick.choice([10.0, 25.0, 60.0])))
    net = allocation.Network(prepare_inventory(reduce(lambda a, b: a.union(b), reports_), empty_nonlot(spark)), Settings())
    plans = allocation.planned(net).cache()
    lanes, lots, use, plan, weight = (defaultdict(dict) for _ in range(5))
    for row in net.bounds.collect():
        key = (row.sender_bu, row.lot_id, row.receiver_bu)
        lanes[row.item_id][key], use[row.item_id][row.receiver_bu] = row, row.r_use
        weight[row.item_id][key] = 11 if row["mode"] == "both" and row.s_expiring > 0 else 1
    for row in net.caps.collect():
        lots[row.item_id].setdefault("all", []).append(row)
    for row in allocation.plan_lanes(plans, proven_only=False).collect():
        plan[row.item_id][row.sender_bu, row.lot_id, row.receiver_bu] = row.qty
    compared = 0
    for row in allocation.plan_status(plans).collect():
        item = row.item_id
        assert not _breaches(plan[item], lanes[item], lots[item].get("all", []), use[item])
        assert row.score == sum(weight[item][key] * units for key, units in plan[item].items()) <= row.bound
        if row.status == "optimal" and math.prod(lane.hi + 1 for lane in lanes[item].values()) <= 30_000:
            assert row.score == _best_score(lanes[item], lots[item]["all"], use[item], weight[item])
            compared += bool(plan[item])
    assert compared >= 5
