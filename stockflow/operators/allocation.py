"""Transfer plans for the whole catalog, made by all sending lots and receiving sites in rounds.

In each round every lot with units left asks sites for room, and every site grants what
its need and the shelf life of its stock allow. Rounds go on until no lane can carry a
legal shipment any more. All steps are windows over one lot or one site, so an item with
very many lots or sites spreads over many tasks.

Several orders of asking are followed at once and each item keeps the best plan. A plan
counts as best only when its score reaches a bound that no plan can pass.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow import columns as K
from stockflow.operators.aggregates import limit_items, restrict_items
from stockflow.operators.network import (
    eligible_items, item_strategy, lane_bounds, providers, receiver_capacity, receivers, sender_capacity,
)
from stockflow.session import StepLog, cut_lineage
from stockflow.settings import Settings

# Score of one unit from a lot with expiring stock in combined mode, and of any other unit.
EXPIRING_WEIGHT = 11
PLAIN_WEIGHT = 1

LANE = [K.ITEM_ID, "sender_bu", K.LOT_ID, "receiver_bu"]
LOT = [K.ITEM_ID, "way", "sender_bu", K.LOT_ID]
SITE = [K.ITEM_ID, "way", "receiver_bu"]
UNLIMITED = 1 << 60
# Writes a table and reads it back.
Save = Callable[[DataFrame], DataFrame]
# Orders of asking in which every lane is open from the start.
PLAIN_ORDERS = 4
# Times that the units which lots can send and sites can take narrow each other.
BOUND_ROUNDS = 3


class Network:
    """The planning inputs of every eligible item, each built when first asked for and then shared."""

    def __init__(self, prepared: DataFrame, settings: Settings = Settings(), texts: Sequence[str] = K.SITE_TEXT):
        """``texts`` names the site attributes that providers and receivers carry; no limit depends on them."""
        self.prepared, self.settings, self.texts = prepared, settings, texts

    # Every later table of the network reads providers and receivers
    # several times; saving them once keeps those plans short.
    @cached_property
    def providers(self) -> DataFrame:
        return cut_lineage(providers(self.prepared, self.texts))

    @cached_property
    def receivers(self) -> DataFrame:
        return cut_lineage(receivers(self.prepared, self.texts))

    @cached_property
    def eligible(self) -> DataFrame:
        found = eligible_items(self.prepared, self.providers, self.receivers)
        if self.settings.max_items:
            found = restrict_items(found, limit_items(found.filter("eligible"), self.settings.max_items))
        return found

    @cached_property
    def strategy(self) -> DataFrame:
        return cut_lineage(item_strategy(self.providers, self.receivers, self.eligible, self.settings.objective))

    @cached_property
    def caps(self) -> DataFrame:
        return sender_capacity(self.providers, self.strategy)

    @cached_property
    def needs(self) -> DataFrame:
        return receiver_capacity(self.receivers, self.strategy)

    @cached_property
    def bounds(self) -> DataFrame:
        return cut_lineage(lane_bounds(self.caps, self.needs))

    def of(self, strategy: DataFrame) -> Network:
        """The network of the items in ``strategy``, a part of this one's; lanes of other items are never built for it."""
        part = copy.copy(self)
        for name in ("caps", "needs", "bounds"):
            vars(part).pop(name, None)
        part.strategy = strategy
        return part

    def only(self, chosen: Callable[[DataFrame], DataFrame]) -> Network:
        """The planning inputs of the items that ``chosen`` keeps of a table with their ids."""
        part = copy.copy(self)
        for name in ("strategy", "caps", "needs", "bounds"):
            setattr(part, name, chosen(getattr(self, name)))
        return part


def _weight() -> Column:
    return F.when((F.col("mode") == "both") & (F.col("s_expiring") > 0), EXPIRING_WEIGHT).otherwise(PLAIN_WEIGHT)


def _shelf_limit(use: str, days: str, ship_days: str) -> Column:
    """Units a site can use before a lot expires, not rounded, as stock may be fractional; null without lots."""
    limit = F.col(use) * (F.col(days) - F.coalesce(F.col(ship_days), F.lit(0.0)))
    return F.when(F.col(K.LOT_ID) != K.NONLOT, F.coalesce(limit, F.lit(0.0)))


def _lanes_and_own_lots(bounds: DataFrame, caps: DataFrame) -> DataFrame:
    """Kept lanes without units, and the lots that receiving sites hold themselves (``own``)."""
    lanes = bounds.select(
        *LANE, F.lit(False).alias("own"), F.greatest("lo", F.lit(1)).alias("lo"), "hi", "cap", "need",
        ((F.col("mode") == "both") & (_weight() == PLAIN_WEIGHT)).alias("late"), _weight().alias("weight"),
        F.col("s_days").alias("days"), _shelf_limit("r_use", "s_days", "s_ship_days").alias("limit"), F.lit(0.0).alias("stock"),
    )
    sites = bounds.filter(F.col(K.LOT_ID) != K.NONLOT).select(K.ITEM_ID, "receiver_bu", "r_use").distinct()
    held = caps.withColumn("receiver_bu", F.col(K.INV_BU)).join(sites, [K.ITEM_ID, "receiver_bu"])
    own = held.select(
        K.ITEM_ID, F.col(K.INV_BU).alias("sender_bu"), K.LOT_ID, "receiver_bu", F.lit(True).alias("own"),
        F.lit(1).alias("lo"), F.lit(0).alias("hi"), "cap", F.lit(None).cast("bigint").alias("need"), F.lit(False).alias("late"),
        F.lit(0).alias("weight"), F.col("days_to_expire").alias("days"),
        _shelf_limit("r_use", "days_to_expire", "default_shipment_days").alias("limit"), F.col(K.LOT_QTY).alias("stock"),
    )
    return lanes.unionByName(own)


def _site_orders():
    """Running windows over a site's lots, soonest expiry first and last."""
    keys = ["days", "sender_bu", K.LOT_ID]
    site = Window.partitionBy(SITE)
    frame = (Window.unboundedPreceding, Window.currentRow)
    return site.orderBy(*keys).rowsBetween(*frame), site.orderBy(*(F.col(key).desc() for key in keys)).rowsBetween(*frame)


def _with_room(rows: DataFrame, late: bool) -> DataFrame:
    """Add ``site_room``, what the receiving site can still take, and ``room``, what the lane can; 0 if below its minimum.

    At each lot it receives, and at each own lot after one, a site's stock up to that
    lot must be used before the lot expires.
    """
    upto, onward = _site_orders()
    rows = rows.withColumn("cap_left", F.col("cap") - F.sum("qty").over(Window.partitionBy(LOT)))
    rows = rows.withColumn("slack", F.col("limit") - F.sum(F.expr("qty + if(own, stock - cap + cap_left, 0)")).over(upto))
    rows = rows.withColumn("slack", F.least("slack", F.min(F.expr("if(own or qty > 0, slack, null)")).over(onward)))
    need_left = F.col("need") - F.sum("qty").over(Window.partitionBy(SITE))
    site_room = F.least(need_left, F.floor(F.col("slack") + 1e-9), F.lit(UNLIMITED))
    rows = rows.withColumns({"site_room": site_room, "least_units": F.expr("if(qty > 0, 1, lo)")})
    room = F.least("site_room", "cap_left", F.col("hi") - F.col("qty"))
    return rows.withColumn("room", F.when((room >= F.col("least_units")) & (F.lit(late) | ~F.col("late")), room).otherwise(0))


def _asked(rows: DataFrame, turn: int, alone: bool) -> DataFrame:
    """Add ``ask``: each lot's units laid out over its open lanes; of those, each site hears one if ``alone``.

    The first way asks the sites with most room first, the second those with least, the others in mixed order.
    Every other searching way asks for less where the rest of a lot or site would fall below the minimum
    shipment, and tries new lanes first, so that the rest can move too.
    """
    sparing = (F.col("way") >= PLAIN_ORDERS) & (F.col("way") % 2 == 1)
    # Sites of about the same room come in mixed order, so that lots don't all ask the same one.
    size = F.floor(4 * F.log2(F.greatest("room", F.lit(1))))
    taste = F.when(F.col("way") == 0, -size).when(F.col("way") == 1, size).otherwise(0)
    mixed = F.xxhash64(F.lit(turn), "way", "sender_bu", K.LOT_ID, "receiver_bu")
    order = sparing & (F.col("qty") > 0), taste, mixed, "receiver_bu"
    left = F.col("cap_left") - F.coalesce(F.sum("room").over(Window.partitionBy(LOT).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ask = F.least("room", left)
    rests = [F.when((rest > 0) & (rest < F.col("lo")), F.col("lo") - rest).otherwise(0) for rest in (left - ask, F.col("site_room") - ask)]
    spared = ask - F.greatest(*rests)
    ask = F.when(sparing & (spared >= F.col("least_units")), spared).otherwise(ask)
    rows = rows.withColumn("ask", F.when((F.col("room") > 0) & (ask >= F.col("least_units")), ask).otherwise(0))
    if alone:
        place = F.row_number().over(Window.partitionBy(SITE).orderBy((F.col("ask") > 0).desc(), "days", "sender_bu", K.LOT_ID))
        rows = rows.withColumn("ask", F.when(place == 1, F.col("ask")).otherwise(0))
    return rows


def _granted(rows: DataFrame) -> DataFrame:
    """Add the units that sites grant to ``qty``, soonest expiry first; ``added`` has them alone."""
    upto, onward = _site_orders()
    rows = rows.withColumns({"asked": F.sum("ask").over(upto), "top": F.min(F.expr("if(ask > 0, site_room, null)")).over(onward)})
    over = F.min(F.expr("if(ask > 0, top - asked, null)")).over(upto)
    rows = rows.withColumn("total", F.col("asked") + F.least(over, F.lit(0)))
    last = F.lag("total", 1, 0).over(Window.partitionBy(SITE).orderBy("days", "sender_bu", K.LOT_ID))
    rows = rows.withColumn("added", F.col("total") - last)
    added = F.when((F.col("ask") > 0) & (F.col("added") >= F.col("least_units")), F.col("added")).otherwise(0)
    return rows.withColumn("added", added).withColumn("qty", F.col("qty") + F.col("added"))


def _filled(rows: DataFrame, late: bool, save: Save) -> DataFrame:
    """Rounds of asking and granting until no lane has room; lanes marked ``late`` wait unless ``late``.

    Where all that sites were asked for falls below the minimum shipments, they hear one lot at a time,
    which always moves units. Items without room on any lane leave the rounds.
    """
    state, settled = rows.columns, []
    alone, turn = False, 0
    while True:
        after = save(_granted(_asked(_with_room(rows, late), turn, alone)).select(*state, "room", "added"))
        moved, is_open = after.agg(F.max("added") > 0, F.max("room") > 0).first()
        if not is_open or (alone and not moved):
            return reduce(DataFrame.union, [*settled, after.select(state)])
        busy = after.filter("room > 0").select(K.ITEM_ID, "way").distinct()
        settled.append(after.join(busy, [K.ITEM_ID, "way"], "left_anti").select(state))
        rows = after.join(busy, [K.ITEM_ID, "way"], "left_semi").select(state)
        alone, turn = not moved, turn + 1


def plan_transfers(net: Network, orders: range, save: Save = cut_lineage) -> DataFrame:
    """A legal plan of every eligible item, the best of those made in these orders: its lanes with units and their ``weight``.

    Each lane carries 0 or ``lo`` to ``hi`` units, no lot ships more than its cap, no site
    takes more than its need or than it can use in time. From the fourth order on a part of the
    lanes, another one each time, waits until the others are filled.
    """
    rows = _lanes_and_own_lots(net.bounds, net.caps).select(
        "*", F.explode(F.sequence(F.lit(orders.start), F.lit(orders.stop - 1))).alias("way"), F.lit(0).cast("bigint").alias("qty")
    )
    held_back = (F.col("way") >= PLAIN_ORDERS) & (F.pmod(F.xxhash64("way", "sender_bu", K.LOT_ID, "receiver_bu"), F.lit(5)) < 2)
    rows = rows.withColumn("late", F.col("late") | held_back)
    # Expiring stock of items in combined mode goes first.
    lanes = _filled(_filled(save(rows), False, save), True, save).filter("qty > 0")
    best = _scores(lanes, "way").groupBy(K.ITEM_ID).agg(F.max_by("way", F.struct("score", "units_moved", -F.col("way"))).alias("way"))
    return lanes.join(best, [K.ITEM_ID, "way"]).select(*LANE, "qty", "weight")


def usable_lanes(net: Network) -> DataFrame:
    """Lanes that some legal plan can use, with ``most``, a bound on their units, and ``site_most``, one on all their site takes.

    Whatever a site receives adds to its own lots that expire later, so it must leave time to use them.
    Its lots count as if they shipped all that their lanes can carry.
    """
    lanes = _lanes_and_own_lots(net.bounds, net.caps).withColumn("way", F.lit(0))
    sent = net.bounds.groupBy(K.ITEM_ID, "sender_bu", K.LOT_ID).agg(F.least(F.max("cap"), F.sum("hi")).alias("sent"))
    for _ in range(BOUND_ROUNDS):
        upto, onward = _site_orders()
        rows = lanes.join(sent, [K.ITEM_ID, "sender_bu", K.LOT_ID], "left")
        rows = rows.withColumn("slack", F.col("limit") - F.sum(F.expr("if(own, stock - coalesce(sent, 0), 0)")).over(upto))
        rows = rows.withColumn("slack", F.least("slack", F.min(F.expr("if(own, slack, null)")).over(onward)))
        rows = rows.withColumn("site_most", F.least("need", F.floor(F.col("slack") + 1e-9)))
        rows = rows.withColumn("most", F.least("hi", "site_most")).filter("not own and most >= lo")
        sent = rows.groupBy(K.ITEM_ID, "sender_bu", K.LOT_ID).agg(F.least(F.max("cap"), F.sum("most")).alias("sent"))
    return rows


def _within(keys: list[str], units: Column) -> Column:
    """Whether a lane is among the largest that ``units`` can open at the same time for the lot or site of ``keys``."""
    group = Window.partitionBy(keys)
    place = F.row_number().over(group.orderBy(F.col("most").desc(), "sender_bu", K.LOT_ID, "receiver_bu"))
    return (place * F.min("lo").over(group) <= F.max(units).over(group)) | F.max(units.isNull()).over(group)


def score_bounds(net: Network, save: Save = cut_lineage) -> DataFrame:
    """Per eligible item its ``bound`` and ``limit``, a closer one; no plan's score passes either.

    ``bound`` takes the least of the caps of the lots with kept lanes, the needs of their
    receivers and the lanes' highs. ``limit`` takes what lots can send and sites can use in time
    over their usable lanes. In combined mode the units of expiring lots count ten times more.
    """
    lots = net.bounds.groupBy(K.ITEM_ID, "sender_bu", K.LOT_ID).agg(
        F.max("cap").alias("cap"), F.sum("hi").alias("hi"), F.max(F.expr("if(s_expiring > 0, cap, 0)")).alias("heavy")
    )
    lots = lots.groupBy(K.ITEM_ID).agg(F.sum("cap").alias("cap"), F.sum("hi").alias("hi"), F.sum("heavy").alias("heavy"))
    sites = net.bounds.groupBy(K.ITEM_ID, "receiver_bu").agg(F.max("need").alias("need")).groupBy(K.ITEM_ID)
    sites = sites.agg(F.when(F.count("need") == F.count("*"), F.sum("need")).alias("need"))

    lanes = save(usable_lanes(net)).withColumn("heavy", F.when(F.col("weight") == EXPIRING_WEIGHT, F.col("most")))
    # Minimum shipments limit how many lanes a lot or a site can use, at best its largest.
    lanes = lanes.withColumns({"lot_uses": _within(LOT, F.col("cap")), "site_uses": _within(SITE, F.col("site_most"))})
    sent = lanes.groupBy(K.ITEM_ID, "sender_bu", K.LOT_ID).agg(
        F.least(F.max("cap"), F.sum(F.expr("if(lot_uses, most, 0)"))).alias("sent"),
        F.least(F.max("cap"), F.sum("heavy")).alias("cap_heavy"), F.sum("heavy").alias("heavy")
    )
    sent = sent.groupBy(K.ITEM_ID).agg(F.sum("sent").alias("sent"), F.sum(F.expr("if(heavy > 0, cap_heavy, 0)")).alias("heavy_sent"))
    got = lanes.groupBy(K.ITEM_ID, "receiver_bu").agg(
        F.least(F.sum(F.expr("if(site_uses, most, 0)")), F.max("site_most")).alias("got"),
        F.least(F.coalesce(F.sum("heavy"), F.lit(0)), F.max(F.expr("if(heavy > 0, site_most, null)"))).alias("heavy_got"),
    )
    got = got.groupBy(K.ITEM_ID).agg(F.sum("got").alias("got"), F.sum("heavy_got").alias("heavy_got"))
    rows = net.strategy.select(K.ITEM_ID, "mode")
    for side in (lots, sites, sent, got):
        rows = rows.join(side, K.ITEM_ID, "left")

    def scored(units: Column, heavy: Column) -> Column:
        units = F.coalesce(units, F.lit(0)).cast("bigint")
        extra = F.when(F.col("mode") == "both", F.least(units, F.coalesce(heavy, F.lit(0)))).otherwise(0)
        return (units + (EXPIRING_WEIGHT - PLAIN_WEIGHT) * extra).cast("bigint")

    bound = scored(F.least("cap", "need", "hi"), F.col("heavy"))
    limit = scored(F.least("sent", "got"), F.least("heavy_sent", "heavy_got"))
    return rows.select(K.ITEM_ID, "mode", bound.alias("bound"), F.least(bound, limit).alias("limit"))


def _scores(plans: DataFrame, *keys: str) -> DataFrame:
    return plans.groupBy(K.ITEM_ID, *keys).agg(F.sum(F.col("qty") * F.col("weight")).alias("score"), F.sum("qty").alias("units_moved"))


def planned(net: Network, save: Save = cut_lineage) -> DataFrame:
    """Plan every eligible item: one row per lane with units, or one without a lane where nothing moves.

    Items whose first plans stay below their limit are planned again in more orders.
    Each row carries its item's mode, ``bound``, the plan's ``score`` and ``units_moved``, and
    the ``status``: ``optimal`` if no plan can score more, else ``feasible``.
    """
    first, more = net.settings.plan_orders, net.settings.search_orders
    limits = save(score_bounds(net, save))
    plans = save(plan_transfers(net, range(first), save))
    short = limits.join(_scores(plans), K.ITEM_ID, "left").filter("coalesce(score, 0) < `limit`").select(K.ITEM_ID)
    short = save(short)
    if more and not short.isEmpty():
        again = plan_transfers(net.only(lambda rows: rows.join(short, K.ITEM_ID, "left_semi")), range(first, first + more), save)
        both = save(plans.withColumn("again", F.lit(0)).union(again.withColumn("again", F.lit(1))))
        best = _scores(both, "again").groupBy(K.ITEM_ID).agg(F.max_by("again", F.struct("score", "units_moved", -F.col("again"))).alias("again"))
        plans = save(both.join(best, [K.ITEM_ID, "again"]).drop("again"))
    rows = limits.join(_scores(plans), K.ITEM_ID, "left").fillna(0, ["score", "units_moved"])
    status = F.when(F.col("score") >= F.col("limit"), "optimal").otherwise("feasible")
    return rows.withColumn("status", status).drop("limit").join(plans.drop("weight"), K.ITEM_ID, "left")


def plan_lanes(plans: DataFrame, proven_only: bool = True) -> DataFrame:
    """Lanes with a positive quantity, of proven-best items unless ``proven_only`` is false."""
    return plans.filter(F.col("qty").isNotNull() & (F.lit(not proven_only) | (F.col("status") == "optimal"))).select(*LANE, "qty")


def plan_status(plans: DataFrame) -> DataFrame:
    """One row per planned item: mode, bound, achieved score, units and status."""
    return plans.select(K.ITEM_ID, "mode", "bound", "score", "units_moved", "status").distinct()


def plan_into(net: Network, path: str) -> DataFrame:
    """Plan all items, keeping every round below ``path``, and return the plans.

    Items leave the rounds as soon as nothing more can move for them. A run started again with the same
    ``path`` and inputs reads the finished rounds and goes on after them, to the same plans.
    """
    log = StepLog(net.strategy.sparkSession, path)
    return log(planned(net, log))
