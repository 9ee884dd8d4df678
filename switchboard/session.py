"""Session construction and session-level settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "switchboard", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    Timestamps in the extracts are wall-clock ``timestamp_ntz`` values, so the
    session zone is pinned to UTC: conversions between zoned and unzoned
    timestamps are then exact. AQE is on so that shuffle partition counts and
    skewed joins are re-planned at runtime.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and staged tables, as the cluster names it.

    Jobs that cut lineage or stage a table write below this folder; it must be
    on storage every executor can reach. It is read from ``spark.checkpoint.dir``
    and an error is raised when the setting is missing.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return value
