"""Tables that a job writes for itself, and joins that suit the size of one side."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 2_000_000


def stored(frame: DataFrame) -> DataFrame:
    """Write the rows below the session's checkpoint folder, which all executors share, and read them back.

    Later steps start from the files, so a lost executor costs no more than its own tasks.
    Without ``spark.checkpoint.dir`` the folder lies in the warehouse.
    """
    conf = frame.sparkSession.conf
    folder = conf.get("spark.checkpoint.dir", None) or f"{conf.get('spark.sql.warehouse.dir')}/_steps"
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def sized(keys: DataFrame) -> DataFrame:
    """Mark a table of narrow rows for broadcast if it has at most BROADCAST_ROWS."""
    few = keys.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return F.broadcast(keys) if few else keys
