"""Materialising an intermediate result that several branches of a plan read."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder named by ``spark.checkpoint.dir``.

    Used where one expensive stage (a deduplicated fact) feeds several
    branches whose column needs differ, so the planner cannot reuse a single
    shuffle for them. The checkpoint lives on shared storage, so a lost
    executor does not force recomputing the stage. Without a configured
    folder the frame is returned unchanged.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            return df
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
