"""Exact quantiles per group without gathering a group's values in one task.

All values are sorted globally by group and value and numbered; the wanted order
statistics of each group are then picked by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.operators.series import numbered


def exact_quantile(df: DataFrame, groups: list[str], value: str, q: float, name: str = "quantile") -> DataFrame:
    """Per group, the q-quantile of ``value`` interpolated linearly between the
    order statistics around position ``q * (n - 1)`` (0-based), as Spark's
    ``percentile`` defines it.  NULL values are ignored."""
    rows = df.select(*groups, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    placed = numbered(rows, [*groups, "_v"])
    spans = placed.groupBy(*groups).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    spans = spans.withColumn("_pos", F.lit(q) * (F.col("_n") - 1)).withColumn("_k", F.floor("_pos").cast("long"))
    rank = F.col("_row") - F.col("_first") - F.col("_k")
    picked = placed.join(spans, groups).filter(rank.isin(0, 1)).groupBy(*groups).agg(
        F.first(F.col("_pos") - F.col("_k")).alias("_part"),
        F.max(F.when(rank == 0, F.col("_v"))).alias("_a"),
        F.max(F.when(rank == 1, F.col("_v"))).alias("_c"),
    )
    between = F.col("_a") + (F.coalesce("_c", "_a") - F.col("_a")) * F.col("_part")
    return picked.select(*groups, between.alias(name))
