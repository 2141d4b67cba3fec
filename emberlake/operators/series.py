"""Ordered series of any length: trailing statistics, and values carried forward.

A window partitioned by series ranks a whole series in one task.  Here the
rows are globally sorted (Spark range-partitions the sort, so even a huge
series spreads over many tasks), and each task works on its own stretch.

For trailing windows the rows are numbered contiguously from per-partition
counts and cut into chunks of ``chunk_rows``; each chunk also receives the
last ``lookback`` rows of the previous chunk as a halo.  To carry a value
forward, the last one of every stretch is handed to the stretches after it,
which takes one small row per partition of the sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.session import shared_root


def in_order(df: DataFrame, order: list) -> DataFrame:
    """``df`` globally sorted by ``order``, with its stretch (``_pid``) and place in
    it (``_mid``).  The sorted rows are checkpointed, so every later use sees the
    same stretches.  The order should tell equal rows apart where it can, as rows
    that are equal in it stay in one stretch."""
    shared_root(df.sparkSession)
    return df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    ).checkpoint()


def carried(rows: DataFrame, keys: list[str], marked: Column, value: Column, name: str, before: bool = False) -> DataFrame:
    """Add ``name``: ``value`` of the last ``marked`` row of the same series, up to
    this row or, with ``before``, strictly before it; NULL if there is none.

    ``rows`` come from ``in_order``, sorted by ``keys`` first, so a series may cross
    any number of stretches.  Several columns can be carried one after another.
    """
    state = F.when(marked, F.struct(F.struct(*keys).alias("series"), value.alias("value")))
    staged = rows.withColumn("_state", state)
    ends = staged.groupBy("_pid").agg(F.max_by("_state", F.when(F.col("_state").isNotNull(), F.col("_mid"))).alias("_end"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("_pid", F.last("_end", ignorenulls=True).over(earlier).alias("_handed"))
    stretch = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    found = staged.withColumn("_own", F.last("_state", ignorenulls=True).over(stretch)).join(F.broadcast(ends), "_pid")
    last = F.coalesce("_own", "_handed")
    same = last["series"].eqNullSafe(F.struct(*keys))
    return found.withColumn(name, F.when(same, last["value"])).drop("_state", "_own", "_handed")


def numbered(df: DataFrame, order: list) -> DataFrame:
    """``df`` globally sorted by ``order`` with a contiguous 0-based ``_row``.

    Monotonic ids are contiguous within a sorted partition, so the row counts of
    the partitions before it (a table of one row per partition) shift them into
    global positions.
    """
    sorted_rows = in_order(df, order)
    sizes = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first_mid"))
    before = Window.partitionBy(F.lit(0)).orderBy("_pid")
    shifts = sizes.select("_pid", (F.sum("_n").over(before) - F.col("_n") - F.col("_first_mid")).alias("_shift"))
    return sorted_rows.join(shifts, "_pid").withColumn("_row", F.col("_mid") + F.col("_shift")).drop("_pid", "_mid", "_shift")


def trailing_stats(
    df: DataFrame,
    series: list[str],
    order: list[str],
    value: str,
    lookback: int,
    chunk_rows: int = 100_000,
) -> DataFrame:
    """Add ``trailing_mean`` and ``trailing_stddev`` (sample) of ``value`` over
    the up-to-``lookback`` preceding rows of each series, ordered by
    ``order`` (NULLs first), computed chunk by chunk."""
    rows = numbered(df, [*series, *order])
    firsts = rows.groupBy(*series).agg(F.min("_row").alias("_first"))
    pos = rows.join(firsts, series).withColumn("_pos", F.col("_row") - F.col("_first"))
    pos = pos.withColumn("_chunk", F.floor(F.col("_pos") / chunk_rows).cast("long"))
    own = pos.withColumn("_halo", F.lit(False))
    halo = (
        pos.filter(F.col("_pos") % chunk_rows >= chunk_rows - lookback)
        .withColumn("_chunk", F.col("_chunk") + 1)
        .withColumn("_halo", F.lit(True))
    )
    w = Window.partitionBy(*series, "_chunk").orderBy("_pos").rowsBetween(-lookback, -1)
    stats = own.unionByName(halo).select(
        "*",
        F.avg(value).over(w).alias("trailing_mean"),
        F.stddev_samp(value).over(w).alias("trailing_stddev"),
    )
    return stats.filter(~F.col("_halo")).drop("_row", "_first", "_pos", "_chunk", "_halo")
