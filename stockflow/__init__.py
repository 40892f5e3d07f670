"""stockflow: inventory rebalancing analytics on Apache Spark.

The library reads lot-tracked and non-lot inventory reports of a network of
sites, cleans them, derives expiry and balance metrics per site, item and lot,
and recommends lot-level transfers between sites.  Every step is a function
from DataFrames to DataFrames, so a whole catalog is processed in one lazy
Spark plan partitioned by item.
"""

from stockflow.settings import Settings

__all__ = ["Settings"]
