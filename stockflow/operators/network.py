"""The transfer network: sending lots, receiving sites, lanes and their limits.

One provider is one (item, site, lot); one receiver is one (item, site); a
lane pairs a provider with a receiver of the same item at another site.
Everything is grouped or joined on ``item_id`` first, so each item's network
is built where its rows already are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow import columns as K
from stockflow.functions import round_to, whole_ceil, whole_floor

MODES = ("surplus", "expire", "both")
# Lanes that one task pairs, about; items with more are dealt out to several.
LANES_PER_PIECE = 16_000_000


def _mean(c: str) -> Column:
    return F.avg(F.col(c)).alias(c)


def _zero_sum(c: str) -> Column:
    return F.coalesce(F.sum(F.col(c)), F.lit(0.0)).alias(c)


def _text(c: str) -> Column:
    # Site attributes repeat on every row of a site; the least non-null value
    # is a deterministic choice when rows disagree.
    return F.min(F.col(c)).alias(c)


def providers(prepared: DataFrame, texts: Sequence[str] = K.SITE_TEXT) -> DataFrame:
    """One row per sending lot (item, site, lot) of sites allowed to send.

    Sums of expiring units, lot balance and lot quantity; means over non-null
    values of the site figures (balance rounded to 2 places, use to 7); the
    earliest expiry; the strictest send flag; of the site's ``texts`` the least.
    """
    aggs = [
        F.min(K.EXPIRE_DATE).alias(K.EXPIRE_DATE),
        _zero_sum("items_to_expire"),
        _zero_sum("doi_balance"),
        _zero_sum(K.LOT_QTY),
        round_to(F.avg("bu_doi_balance"), 2).alias("bu_doi_balance"),
        round_to(F.avg(K.USE), 7).alias(K.USE),
        _mean(K.PRICE), _mean(K.MIN_SHIPMENT), _mean(K.SITE_QTY),
        F.avg("days_to_expire").alias("days_to_expire"),
        _mean("default_shipment_days"), _mean(K.DOI_TARGET), _mean("delta_doi"),
        _mean("bu_oh_transit_days_supply"), _mean("bu_oh_days_supply"), _mean("bu_item_qty_in_transfer"),
        F.min(K.CAN_SEND).alias(K.CAN_SEND), F.min(K.CAN_RECEIVE).alias(K.CAN_RECEIVE),
        F.bool_and(F.col(K.FLAG_NON_LOT)).alias(K.FLAG_NON_LOT),
    ] + [_text(c) for c in texts]
    return (
        prepared.groupBy(K.ITEM_ID, K.INV_BU, K.LOT_ID).agg(*aggs)
        .filter(F.col(K.CAN_SEND) > 0)
    )


def receivers(prepared: DataFrame, texts: Sequence[str] = K.SITE_TEXT) -> DataFrame:
    """One row per receiving site and item, for sites whose item status is Active.

    A site qualifies when its non-null statuses are all exactly ``Active``
    and there is at least one.  Sites that may not send still receive.
    """
    status = F.col("bu_item_status")
    aggs = [
        _zero_sum("items_to_expire"),
        round_to(F.avg("bu_doi_balance"), 2).alias("bu_doi_balance"),
        round_to(F.avg(K.USE), 7).alias(K.USE),
        _mean(K.PRICE), _mean(K.DOI_TARGET), _mean(K.SITE_QTY), _mean("bu_oh_days_supply"),
        _mean("default_shipment_days"), _mean(K.MIN_SHIPMENT), _mean("delta_doi"),
        _mean("bu_oh_transit_days_supply"), _mean("bu_item_qty_in_transfer"),
        F.min(K.CAN_SEND).alias(K.CAN_SEND), F.min(K.CAN_RECEIVE).alias(K.CAN_RECEIVE),
        F.bool_and(status == "Active").alias("_active"),
        F.count(status).alias("_statuses"),
    ] + [_text(c) for c in texts]
    return (
        prepared.groupBy(K.ITEM_ID, K.INV_BU).agg(*aggs)
        .filter(F.coalesce(F.col("_active"), F.lit(False)) & (F.col("_statuses") > 0))
        .drop("_active", "_statuses")
    )


def eligible_items(prepared: DataFrame, prov: DataFrame, recv: DataFrame) -> DataFrame:
    """Per item of the prepared inventory: provider and receiver counts and eligibility.

    An item is eligible with at least one provider and one receiver and
    either some receiver use or some provider stock.
    """
    items = prepared.select(K.ITEM_ID).distinct()
    p = prov.groupBy(K.ITEM_ID).agg(
        F.count(F.lit(1)).alias("provider_rows"), F.coalesce(F.sum(K.SITE_QTY), F.lit(0.0)).alias("_stock")
    )
    r = recv.groupBy(K.ITEM_ID).agg(
        F.count(F.lit(1)).alias("receiver_rows"), F.coalesce(F.sum(K.USE), F.lit(0.0)).alias("_use")
    )
    out = items.join(p, K.ITEM_ID, "left").join(r, K.ITEM_ID, "left")
    pr = F.coalesce(F.col("provider_rows"), F.lit(0)).cast("long")
    rr = F.coalesce(F.col("receiver_rows"), F.lit(0)).cast("long")
    ok = (pr > 0) & (rr > 0) & ((F.coalesce(F.col("_use"), F.lit(0.0)) != 0) | (F.coalesce(F.col("_stock"), F.lit(0.0)) != 0))
    return out.select(K.ITEM_ID, pr.alias("provider_rows"), rr.alias("receiver_rows"), ok.alias("eligible"))


def item_eligibility(prepared: DataFrame) -> DataFrame:
    """:func:`eligible_items` in one pass over the prepared inventory, for jobs that need no providers and receivers."""
    status = F.col("bu_item_status")
    lots = prepared.groupBy(K.ITEM_ID, K.INV_BU, K.LOT_ID).agg(
        F.coalesce(F.min(K.CAN_SEND) > 0, F.lit(False)).alias("sends"), F.avg(K.SITE_QTY).alias("stock"),
        F.sum(K.USE).alias("use"), F.count(K.USE).alias("uses"),
        F.min(F.coalesce(status == "Active", F.lit(True))).alias("active"), F.count(status).alias("statuses"),
    )
    sites = lots.groupBy(K.ITEM_ID, K.INV_BU).agg(
        F.count_if("sends").alias("senders"), F.sum(F.when(F.col("sends"), F.col("stock"))).alias("stock"),
        round_to(F.try_divide(F.sum("use"), F.sum("uses")), 7).alias("use"),
        (F.min("active") & (F.sum("statuses") > 0)).alias("takes"),
    )
    items = sites.groupBy(K.ITEM_ID).agg(
        F.sum("senders").alias("provider_rows"), F.count_if("takes").alias("receiver_rows"),
        F.coalesce(F.sum("stock"), F.lit(0.0)).alias("stock"), F.coalesce(F.sum(F.when(F.col("takes"), F.col("use"))), F.lit(0.0)).alias("use"),
    )
    ok = (F.col("provider_rows") > 0) & (F.col("receiver_rows") > 0) & ((F.col("use") != 0) | (F.col("stock") != 0))
    return items.select(K.ITEM_ID, "provider_rows", "receiver_rows", ok.alias("eligible"))


def eligible_only(df: DataFrame, eligible: DataFrame) -> DataFrame:
    """Rows of eligible items only, as a semi-join."""
    return df.join(eligible.filter("eligible").select(K.ITEM_ID), K.ITEM_ID, "left_semi")


def item_strategy(prov: DataFrame, recv: DataFrame, eligible: DataFrame, objective: str = "both") -> DataFrame:
    """Each eligible item's planning mode.

    With E the providers' expiring units and H the receivers' shortage units:
    ``surplus`` when every provider is non-lot or E <= 0, else ``expire``
    when H <= E, else the caller's objective.
    """
    if objective not in MODES:
        raise ValueError(f"objective must be one of {MODES}")
    e = prov.groupBy(K.ITEM_ID).agg(
        F.coalesce(F.sum("items_to_expire"), F.lit(0.0)).alias("expiring_units"),
        F.bool_and(F.col(K.LOT_ID) == K.NONLOT).alias("_all_nonlot"),
    )
    h = recv.groupBy(K.ITEM_ID).agg(
        F.coalesce(F.sum(F.greatest(-F.coalesce(F.col("bu_doi_balance"), F.lit(0.0)), F.lit(0.0))), F.lit(0.0))
        .alias("shortage_units")
    )
    items = eligible.filter("eligible").select(K.ITEM_ID)
    out = items.join(e, K.ITEM_ID, "left").join(h, K.ITEM_ID, "left").fillna(
        {"expiring_units": 0.0, "shortage_units": 0.0}
    )
    mode = (
        F.when(F.coalesce(F.col("_all_nonlot"), F.lit(True)) | (F.col("expiring_units") <= 0), F.lit("surplus"))
        .when(F.col("shortage_units") <= F.col("expiring_units"), F.lit("expire"))
        .otherwise(F.lit(objective))
    )
    return out.select(K.ITEM_ID, "expiring_units", "shortage_units", mode.alias("mode"),
                      F.coalesce(F.col("_all_nonlot"), F.lit(True)).alias("non_lot_item"))


def sender_capacity(prov: DataFrame, strategy: DataFrame) -> DataFrame:
    """``cap``: the most whole units a sending lot may ship, by the item's mode.

    surplus: max(p, 0); expire: e; both: max(p, e, 0), with p the lot
    balance (null as 0) and e its expiring units.
    """
    p = F.coalesce(F.col("doi_balance"), F.lit(0.0))
    e = F.coalesce(F.col("items_to_expire"), F.lit(0.0))
    raw = (
        F.when(F.col("mode") == "surplus", F.greatest(p, F.lit(0.0)))
        .when(F.col("mode") == "expire", e)
        .otherwise(F.greatest(p, e, F.lit(0.0)))
    )
    return prov.join(strategy.select(K.ITEM_ID, "mode"), K.ITEM_ID, "inner").withColumn(
        "cap", F.greatest(whole_floor(raw), F.lit(0).cast("long"))
    )


def receiver_capacity(recv: DataFrame, strategy: DataFrame) -> DataFrame:
    """``need``: the most whole units a receiving site may take; null means no limit.

    0 when the site uses none; no limit in expire mode; otherwise its
    shortage max(-r, 0).
    """
    r = F.coalesce(F.col("bu_doi_balance"), F.lit(0.0))
    need = (
        F.when(F.coalesce(F.col(K.USE), F.lit(0.0)) == 0, F.lit(0).cast("long"))
        .when(F.col("mode") == "expire", F.lit(None).cast("long"))
        .otherwise(whole_floor(F.greatest(-r, F.lit(0.0))))
    )
    return recv.join(strategy.select(K.ITEM_ID, "mode"), K.ITEM_ID, "inner").withColumn("need", need)


def _in_pieces(sender: DataFrame, receiver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``piece``: an item with very many lanes has its lots dealt out to pieces, each with all its sites."""
    lots = sender.groupBy(K.ITEM_ID).agg(F.count("*").alias("lots"))
    lanes = lots.join(receiver.groupBy(K.ITEM_ID).agg(F.count("*").alias("sites")), K.ITEM_ID)
    pieces = F.ceil(F.least(F.col("lots"), F.col("lots") * F.col("sites") / LANES_PER_PIECE)).alias("pieces")
    large = F.broadcast(lanes.select(K.ITEM_ID, pieces).filter("pieces > 1"))
    s, r = (side.join(large, K.ITEM_ID, "left").withColumn("pieces", F.coalesce("pieces", F.lit(1))) for side in (sender, receiver))
    s = s.withColumn("piece", F.pmod(F.xxhash64("sender_bu", K.LOT_ID), "pieces"))
    return s.drop("pieces"), r.withColumn("piece", F.explode(F.expr("sequence(0L, pieces - 1)"))).drop("pieces")


def _pair(sender: DataFrame, receiver: DataFrame, sender_cols, receiver_cols) -> DataFrame:
    s = sender.select(K.ITEM_ID, F.col(K.INV_BU).alias("sender_bu"), K.LOT_ID, *sender_cols)
    r = receiver.select(K.ITEM_ID, F.col(K.INV_BU).alias("receiver_bu"), *receiver_cols)
    s, r = _in_pieces(s, r)
    return s.join(r, [K.ITEM_ID, "piece"]).filter(F.col("sender_bu") != F.col("receiver_bu")).drop("piece")


def transfer_lanes(prov: DataFrame, recv: DataFrame, eligible: DataFrame, sender_cols=(), receiver_cols=()) -> DataFrame:
    """Every sending lot paired with every receiving site of the same eligible item,
    never a site with itself; the named columns of both ends come along."""
    return _pair(eligible_only(prov, eligible), eligible_only(recv, eligible), sender_cols, receiver_cols)


def lane_terms() -> list[Column]:
    """Per-lane minimum shipment ``lo`` and shelf-life ``headroom`` from joined sender and receiver columns."""
    lo = whole_ceil(F.try_divide(F.coalesce(F.col("s_min_shipment"), F.lit(K.DEFAULT_MIN_SHIPMENT)), F.col("r_price")))
    s = F.coalesce(F.col("s_ship_days"), F.lit(0.0))
    head = F.when(F.col(K.LOT_ID) == K.NONLOT, F.lit(None).cast("long")).otherwise(
        whole_floor(F.col("r_use") * (F.col("s_days") - s))
    )
    return [lo.alias("lo"), head.alias("headroom")]


def _sender_cols() -> list[Column]:
    return [
        F.col(K.MIN_SHIPMENT).alias("s_min_shipment"), F.col("default_shipment_days").alias("s_ship_days"),
        F.col("days_to_expire").alias("s_days"), F.col("items_to_expire").alias("s_expiring"),
    ]


def _receiver_cols() -> list[Column]:
    return [F.col(K.PRICE).alias("r_price"), F.col(K.USE).alias("r_use")]


def lanes_with_terms(prov: DataFrame, recv: DataFrame, eligible: DataFrame, receiver_cols=()) -> DataFrame:
    """All lanes of eligible items with ``lo`` and ``headroom``; the named columns of the receivers come along."""
    lanes = transfer_lanes(prov, recv, eligible, _sender_cols(), [*_receiver_cols(), *receiver_cols])
    return lanes.select("*", *lane_terms())


def largest_minimum(caps: DataFrame, needs: DataFrame) -> DataFrame:
    """Per item with one sending row a site, the largest ``lo`` of its lanes as ``max_lo``.

    A lane's minimum grows with the sender's least shipment value and falls with
    the receiver's price, so two sites at the far end of each side hold the largest;
    two, because no site sends to itself. Items whose receivers all lack a price have no row.
    """
    def first_two(df: DataFrame, order: Column) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(K.ITEM_ID).orderBy(order, K.INV_BU))
        return df.withColumn("_place", place).filter("_place <= 2")

    senders = first_two(caps, F.coalesce(F.col(K.MIN_SHIPMENT), F.lit(K.DEFAULT_MIN_SHIPMENT)).desc())
    receivers_ = first_two(needs.filter(F.col(K.PRICE) > 0), F.col(K.PRICE).asc())
    lanes = _pair(senders, receivers_, _sender_cols(), _receiver_cols()).select(K.ITEM_ID, *lane_terms())
    return lanes.groupBy(K.ITEM_ID).agg(F.max("lo").alias("max_lo"))


def lane_bounds(caps: DataFrame, needs: DataFrame, sender_cols=(), receiver_cols=()) -> DataFrame:
    """Lanes that can carry a legal shipment, with ``lo`` and ``hi``.

    ``hi`` is the least of the sender's cap, the receiver's need (when
    limited) and the shelf-life headroom (lot lanes).  Lanes with
    hi < max(lo, 1) are dropped.  Senders with no capacity and receivers
    with no need are dropped before pairing, so dead pairs are never built.
    ``caps`` and ``needs`` are the outputs of :func:`sender_capacity` and
    :func:`receiver_capacity` for eligible items; the named columns of both come along.
    """
    s = caps.filter(F.col("cap") >= 1)
    r = needs.filter(F.col("need").isNull() | (F.col("need") >= 1))
    lanes = _pair(s, r, [*_sender_cols(), "cap", "mode", *sender_cols], [*_receiver_cols(), "need", *receiver_cols])
    lanes = lanes.select("*", *lane_terms())
    hi = F.least(F.col("cap"), F.col("need"), F.col("headroom"))
    return lanes.withColumn("hi", hi).filter((F.col("hi") >= F.col("lo")) & (F.col("hi") >= 1))
