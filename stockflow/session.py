"""Spark session helpers."""

from __future__ import annotations

import os
import uuid
from itertools import count

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "stockflow",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings the jobs expect: AQE on, UTC, no web UI.

    ``checkpoint_dir`` sets ``spark.checkpoint.dir``, the shared folder for
    checkpoints and written tables; on a cluster it must be a path every
    executor reaches.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  Only when the session names none, a
    folder in the warehouse is set, which the executors share too.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir')}/_steps"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read back.

    Later plans start from the saved files and read only the columns they need, and a
    lost executor never recomputes what came before.
    """
    path = run_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StepLog:
    """Tables that a job writes one after the other below ``folder``; a job started again reads the finished ones.

    The job must ask for its steps in the same order each time. Every attempt writes a folder of its own, and
    counts once Spark has marked it as complete, so a stop in the middle of a step leaves nothing that is read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.steps = spark, folder, count()

    def _complete(self, step: str) -> str | None:
        jvm = self.spark._jvm
        marks = jvm.org.apache.hadoop.fs.Path(f"{step}/*/_SUCCESS")
        found = marks.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(marks)
        return min(str(mark.getPath().getParent()) for mark in found) if found else None

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def __call__(self, df: DataFrame) -> DataFrame:
        """``df`` as it was saved by this step, now or in an earlier run."""
        step = f"{self.folder}/step-{next(self.steps):04d}"
        path = self._complete(step)
        if not path:
            path = f"{step}/{uuid.uuid4().hex}"
            self._write(df, path)
        return self.spark.read.schema(df.schema).parquet(path)


def run_dir(spark: SparkSession, name: str, inputs: object = None) -> str:
    """A folder below the shared folder for the outputs of one run: a new one, or always the same for given ``inputs``."""
    base = shared_dir(spark)
    run = uuid.uuid5(uuid.NAMESPACE_OID, repr(inputs)) if inputs is not None else uuid.uuid4()
    return os.path.join(base, f"{name}-{run.hex}")
