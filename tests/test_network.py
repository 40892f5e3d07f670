"""The transfer network on small made-up reports: what each table needs, and lanes of items with many sites."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockflow.operators import aggregates, allocation, audit, network
from stockflow.plans.prepare import prepare_inventory

from reports import lot_report, nonlot_report


@pytest.fixture
def stock(spark):
    lots = [("1", "A", 90, 40, 1), ("1", "B", 50, 300, 1), ("2", "A", 2, 60, 3), ("3", "C", 1, 90, 2), ("4", "B", 70, 20, 1)]
    return prepare_inventory(lot_report(spark, lots), nonlot_report(spark, [("1", 500, 1), ("2", 3, 4)]))


def _lanes_unbuilt(net):
    return "bounds" not in vars(net)


def _rows(table):
    return sorted(map(str, table.select(sorted(table.columns)).collect()))


def test_item_modes_need_no_lanes(stock):
    net = allocation.Network(stock)
    assert {row.item_id for row in net.strategy.collect()} == {"77", "88"}
    assert _lanes_unbuilt(net)


def test_receivers_of_eligible_items_need_no_lanes(stock):
    net = allocation.Network(stock)
    assert network.eligible_only(net.receivers, net.eligible).count() == 6
    assert _lanes_unbuilt(net)


def test_what_lots_can_send_needs_no_lanes(stock):
    net = allocation.Network(stock)
    assert net.caps.filter("cap > 0").count() > 0
    assert _lanes_unbuilt(net)


def test_what_sites_can_take_needs_no_lanes(stock):
    net = allocation.Network(stock)
    assert net.needs.filter("need > 0").count() > 0
    assert _lanes_unbuilt(net)


def test_eligible_items_need_no_lanes(stock):
    net = allocation.Network(stock)
    assert net.eligible.filter("eligible").count() == 2
    assert _lanes_unbuilt(net)
    assert "strategy" not in vars(net)


@pytest.fixture
def many_pieces(monkeypatch):
    monkeypatch.setattr(network, "LANES_PER_PIECE", 2)


def test_lanes_of_a_large_item_are_paired_in_pieces(stock, many_pieces):
    net = allocation.Network(stock)
    lots, sites = network._in_pieces(net.providers.withColumnRenamed("inv_bu", "sender_bu"), net.receivers)
    assert lots.filter("item_id = '77'").select("piece").distinct().count() > 1
    assert sites.filter("item_id = '77'").count() == 4 * 5
    lanes = network.transfer_lanes(net.providers, net.receivers, net.eligible).collect()
    pairs = {(p.item_id, p.inv_bu, p.lot_id, r.inv_bu) for p in net.providers.collect() for r in net.receivers.collect()
             if p.item_id == r.item_id and p.inv_bu != r.inv_bu}
    assert len(lanes) == len(pairs) == 17 and {tuple(lane) for lane in lanes} == pairs


def test_minimum_shipments_are_the_same_in_pieces(stock, many_pieces):
    net = allocation.Network(stock)
    lanes = network.lanes_with_terms(net.providers, net.receivers, net.eligible)
    assert [row.lo for row in lanes.select("lo").collect()] == [5] * 17
    assert _lanes_unbuilt(net)


def test_shelf_life_is_the_same_in_pieces(stock, many_pieces):
    net = allocation.Network(stock)
    lanes = network.lanes_with_terms(net.providers, net.receivers, net.eligible).filter("sender_bu = '1' and lot_id = 'A'")
    assert {row.receiver_bu: row.headroom for row in lanes.collect()} == {"2": 3 * 38, "3": 2 * 38, "4": 38}
    assert _lanes_unbuilt(net)


def test_kept_lanes_are_the_same_in_pieces(stock, monkeypatch):
    net = allocation.Network(stock)
    whole = _rows(net.bounds)
    monkeypatch.setattr(network, "LANES_PER_PIECE", 2)
    assert whole and _rows(network.lane_bounds(net.caps, net.needs)) == whole


def test_lanes_with_their_limits_are_audited_without_a_join(stock):
    net = allocation.Network(stock)
    plan = net.bounds.withColumn("qty", F.col("hi") * 2)
    joined = audit.audit_plan(plan.select("item_id", "sender_bu", "lot_id", "receiver_bu", "qty"), net.bounds)
    assert joined.count() > 0
    assert _rows(audit.audit_lanes(plan)) == _rows(joined)


def test_distinct_lots_keep_small_sketches_of_items_with_few(stock, capsys):
    found = aggregates.approx_distinct_lots(stock)
    assert {row.item_id: (row.rows, row.lots, row.sites) for row in found.collect()} == {"77": (5, 3, 4), "88": (2, 1, 2)}
    found.explain()
    assert "hll_sketch_agg" in capsys.readouterr().out


def test_one_pass_finds_the_same_eligible_items(stock):
    """Repeated rows, null and mixed site statuses, blocked senders and items that nobody uses or holds."""
    site, item = F.col("inv_bu"), F.col("item_id")
    status = F.when((site == "1") & (F.col("lot_id") == "A"), None).when((site == "2") & (item == "77"), "Inactive").otherwise("Active")
    mixed = stock.union(stock).withColumn("bu_item_status", status)
    blocked = stock.withColumns({"item_id": F.concat(item, F.lit("b")), "can_transfer_inventory": F.lit(0)})
    idle = stock.withColumns({"item_id": F.concat(item, F.lit("i")), "average_item_daily_use": F.lit(None).cast("double"), "bu_qty_on_hand": F.lit(0.0)})
    rows = mixed.union(blocked.select(stock.columns)).union(idle.select(stock.columns))
    expected = network.eligible_items(rows, network.providers(rows), network.receivers(rows))
    found = network.item_eligibility(rows)
    assert found.dtypes == expected.dtypes
    assert _rows(found) == _rows(expected)
    assert {row.item_id for row in found.filter("eligible").collect()} == {"77", "88"}
