"""Writers and readers for the lakehouse zones (partitioned Parquet and JSON).

Writes replace only the partitions they carry (dynamic partition overwrite),
so a rerun or a retried batch replaces its own output and leaves other dates
alone.  Timestamps are stored as TIMESTAMP_MICROS so Parquet statistics can
skip row groups on time filters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberlake.session import shared_root


def prepare_writes(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    fmt: str = "parquet",
    rebalance: bool = True,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_by``, replacing
    only the partitions present in ``df``.

    ``rebalance`` adds a rebalance hint on the partition columns, so adaptive
    execution sizes the output files instead of writing one tiny file per task
    and partition (skewed partitions are split, not sent to one task).
    ``finish`` adds columns that follow from the others after that, so that
    they are not shuffled.
    """
    prepare_writes(df.sparkSession)
    out = df.hint("rebalance", *partition_by) if rebalance and partition_by else df
    out = finish(out) if finish else out
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def clear_partitions(spark: SparkSession, path: str, schema: StructType, column: str, values: Iterable[str]) -> None:
    """Overwrite the named partitions with no rows.

    Dynamic overwrite leaves a partition alone when no new rows fall in it,
    which would keep stale rows of a date that came out empty; an empty
    overwrite of that partition's folder clears it.
    """
    prepare_writes(spark)
    data_schema = StructType([f for f in schema.fields if f.name != column])
    for value in values:
        spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def empty_partitions(partitions: DataFrame, path: str, zone_schema: StructType) -> None:
    """Empty the partitions of a zone that ``partitions`` lists by all partition
    columns, in order.  The list is collected, so it should be short: the dates of a
    batch, or those that lost their last row."""
    schema = StructType([f for f in zone_schema.fields if f.name not in partitions.columns])
    for row in partitions.select(*[F.col(c).cast("string") for c in partitions.columns]).distinct().collect():
        folder = "/".join(f"{c}={v}" for c, v in row.asDict().items())
        partitions.sparkSession.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/{folder}")


def remove_rows(zone: DataFrame, path: str, partition_by: list[str], gone: DataFrame) -> None:
    """Remove the rows of ``zone`` that match ``gone`` on all its columns.  Only
    partitions that hold such rows are written again; those left without any row are
    emptied."""
    prepare_writes(zone.sparkSession)
    touched = zone.join(gone, gone.columns, "left_semi").select(*partition_by).distinct()
    shared_root(zone.sparkSession)
    touched = touched.checkpoint()  # the zone changes below
    kept = zone.join(F.broadcast(touched), partition_by, "left_semi").join(gone, gone.columns, "left_anti").checkpoint()
    left = kept.select(*partition_by).distinct()
    write_partitioned(kept.select(zone.columns), path, partition_by)
    empty_partitions(touched.join(left, partition_by, "left_anti"), path, zone.schema)
    zone.sparkSession.catalog.refreshByPath(path)


def read_zone(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned zone with an explicit schema (partition columns
    included), so empty partition values and types read back as written."""
    return spark.read.schema(schema).option("basePath", path).format(fmt).load(path)


def replace_dates(
    df: DataFrame,
    path: str,
    schema: StructType,
    date_column: str,
    dates: list[str],
) -> None:
    """Replace the given date partitions of a zone with the rows of ``df``.

    Dates in ``dates`` with no rows in ``df`` are cleared; dates not listed
    are untouched.  ``dates`` is a short, bounded list of ISO dates chosen by
    the caller (a nightly date or a backfill range).  Cached readers of the zone,
    such as serving views, see the new rows from their next call on.
    """
    spark = df.sparkSession
    # Materialize once in the shared checkpoint folder: the dates present and
    # the write then read the same rows, and the lineage is cut before the
    # zone's partitions are replaced.
    shared_root(spark)
    df = df.checkpoint()
    present = {
        str(r[0])
        for r in df.select(date_column).distinct().filter(F.col(date_column).isin(dates)).collect()
    }
    write_partitioned(df.filter(F.col(date_column).isin(dates)), path, [date_column])
    clear_partitions(spark, path, schema, date_column, [d for d in dates if d not in present])
    spark.catalog.refreshByPath(path)


def read_parquet_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """Read a Parquet table, or None when nothing has been written there yet.
    Any other failure is raised."""
    from pyspark.errors import AnalysisException

    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def compact_zone(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date_column: str,
    out_path: str,
) -> DataFrame:
    """Rewrite a zone written in many small per-batch files into one set of
    date partitions sized by adaptive execution (a rebalance on the date),
    without changing its rows.  Returns, per date, the rows and the number of
    files before and after.  The source zone is left in place."""
    def files_per_date(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(date_column).agg(
            F.count(F.lit(1)).alias(f"rows_{name}"), F.count_distinct(F.col("_metadata.file_path")).alias(f"files_{name}")
        )

    source = read_zone(spark, path, schema)
    data_columns = [f.name for f in schema.fields if f.name != "batch"]
    write_partitioned(source.select(*data_columns), out_path, [date_column])
    out_schema = StructType([f for f in schema.fields if f.name != "batch"])
    before = files_per_date(source, "before")
    after = files_per_date(read_zone(spark, out_path, out_schema), "after")
    return before.join(after, date_column, "full").select(
        date_column,
        F.coalesce("rows_after", F.lit(0)).alias("rows"),
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        F.coalesce("files_before", F.lit(0)).alias("files_before"),
        F.coalesce("files_after", F.lit(0)).alias("files_after"),
    )
