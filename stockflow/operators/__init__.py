"""DataFrame-to-DataFrame operators of the rebalancing job."""
