"""Gold: daily totals per currency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GOLD_COLUMNS = ["report_date", "currency", "total_amount", "unique_transactions"]


def daily_currency_totals(silver: DataFrame, decimal_scale: int | None = None) -> DataFrame:
    """Per (report_date, currency): summed amount and distinct transaction count.

    ``report_date`` is the UTC date of ``occurred_at``; a NULL currency is its
    own group.  Redelivered copies are summed each time but counted once.
    Grouping by date lets one pass serve every day.  With ``decimal_scale`` the
    sum is taken in ``decimal(38, scale)`` and cast back to double, which makes
    it independent of row order.
    """
    amount: Column = F.col("amount")
    if decimal_scale is not None:
        amount = amount.cast(f"decimal(38,{decimal_scale})")
    total = F.sum(amount)
    if decimal_scale is not None:
        total = total.cast("double")
    return (
        silver.withColumn("report_date", F.to_date("occurred_at"))
        .groupBy("report_date", "currency")
        .agg(total.alias("total_amount"), F.count_distinct("event_id").alias("unique_transactions"))
        .select(*GOLD_COLUMNS)
    )


def filter_previous_day(df: DataFrame, processing_date: str, column: str = "occurred_at") -> DataFrame:
    """Rows whose instant falls on the UTC day before ``processing_date``.

    Expressed as a half-open instant range so that Parquet statistics and
    ``event_date`` partitions can prune the scan.
    """
    day = F.date_sub(F.to_date(F.lit(processing_date)), 1)
    start = day.cast("timestamp")
    end = F.to_date(F.lit(processing_date)).cast("timestamp")
    return df.filter((F.col(column) >= start) & (F.col(column) < end))


def filter_time_range(df: DataFrame, start: str, end: str, column: str = "occurred_at") -> DataFrame:
    """Rows with ``start <= column < end``; both bounds are required dates read
    as UTC midnights (the end is excluded, unlike ``between``)."""
    if not start or not end:
        raise ValueError("both start and end dates are required")
    lo = F.to_date(F.lit(start)).cast("timestamp")
    hi = F.to_date(F.lit(end)).cast("timestamp")
    return df.filter((F.col(column) >= lo) & (F.col(column) < hi))


def gold_revisions(silver_with_log_time: DataFrame) -> DataFrame:
    """What every nightly run makes of gold: one row per run, report date and currency
    that rows entered in, with the totals over all rows that entered until then.

    A row enters with the first UTC midnight after it arrived and occurred.  Amounts and
    events are reduced to one row per run first (an event counts in the run that first
    held it), so what is summed up over the runs of a date is small.
    """
    enters = F.date_add(F.to_date(F.greatest("log_time", "occurred_at")), 1)
    group = [F.to_date("occurred_at").alias("report_date"), F.col("currency")]
    events = silver_with_log_time.groupBy(*group, "event_id", enters.alias("run_date")).agg(F.sum("amount").alias("amount"))
    first = events.groupBy("report_date", "currency", "event_id").agg(F.min("run_date").alias("run_date"))
    keys = ["report_date", "currency", "run_date"]
    amounts = events.groupBy(*keys).agg(F.sum("amount").alias("amount")).withColumn("events", F.lit(0).cast("long"))
    counts = first.groupBy(*keys).agg(F.count(F.lit(1)).alias("events")).withColumn("amount", F.lit(0.0))
    nights = amounts.unionByName(counts).groupBy(*keys).agg(F.sum("amount").alias("amount"), F.sum("events").alias("events"))
    until = Window.partitionBy("report_date", "currency").orderBy("run_date")
    return nights.select(
        "run_date", "report_date", "currency",
        F.row_number().over(until).cast("int").alias("revision"),
        F.sum("amount").over(until).alias("total_amount"),
        F.sum("events").over(until).alias("unique_transactions"),
    )
