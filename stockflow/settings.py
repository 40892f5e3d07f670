"""Run settings shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

OBJECTIVES = ("surplus", "expire", "both")


@dataclass(frozen=True)
class Settings:
    """Options of one rebalancing run.

    objective: planning goal used when an item has more shortage than
        expiring stock: ``surplus``, ``expire`` or ``both``.
    max_items: plan only the first n items in id order; 0 plans all.
    default_min_shipment: least value of one shipment when a site states none.
    keep_send_only: keep rows of sites that may send but not receive.
    expiry_running_max: count expiring units from the running maximum of the
        unused stock instead of its plain difference.
    plan_orders: orders of asking that are tried for every item; the best plan stays.
    search_orders: further orders for items whose plan is not proven best by then.
    output_partitions: number of hash buckets of item ids used for written tables.
    """

    objective: str = "both"
    max_items: int = 0
    default_min_shipment: float = 50.0
    keep_send_only: bool = False
    expiry_running_max: bool = False
    plan_orders: int = 4
    search_orders: int = 8
    output_partitions: int = 16

    def __post_init__(self):
        if self.objective not in OBJECTIVES:
            raise ValueError(f"objective must be one of {OBJECTIVES}, not {self.objective!r}")
        if self.max_items < 0:
            raise ValueError("max_items must be 0 or positive")
