"""Readers for the raw input tables, stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


LOG_PARTITIONS_CONF = "emberlake.log.partitions"


def read_log_table(spark: SparkSession, base_dir: str, name: str = "log_records", partitions: int | None = None) -> DataFrame:
    """The record log; ``partitions`` deals it out anew before parsing, which
    pays for files of a single row group.  Without it the session's setting
    ``emberlake.log.partitions`` counts, which is off by default."""
    log = read_table(spark, base_dir, name)
    partitions = partitions or int(spark.conf.get(LOG_PARTITIONS_CONF, "0"))
    return log.repartition(partitions) if partitions else log
