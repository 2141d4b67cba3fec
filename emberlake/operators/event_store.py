"""One store of events over all feeds: the topic log, ingest batches and file drops.

The same event can arrive several times, within a feed and across feeds.  Copies are
reduced to the one that arrived first by a ``min`` over a struct, which combines before
the shuffle, so an event sent very often is no burden.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions import envelope as E
from emberlake.operators.batches import classify_batch_records, flatten_record_batches
from emberlake.operators.routing import ACCEPTED, classify_records
from emberlake.streaming.drops import json_lines

FEEDS = ("log", "batch", "drop")  # of copies that arrived at once, the first feed's counts

EVENT_STORE_COLUMNS = ["event_id", "event_type", "source", "occurred_at", "feed", "arrived_at", "copies", "feeds"]


def feed_events(classified: DataFrame, feed: str, arrived_at: str, key: tuple[Column, Column, Column, Column]) -> DataFrame:
    """Valid events of one feed.  ``key`` (two texts, two numbers) orders its records."""
    payload = F.col("payload")
    return classified.filter(F.col("outcome") == ACCEPTED).select(
        "event_id",
        F.col(arrived_at).alias("arrived_at"),
        F.lit(FEEDS.index(feed)).alias("feed"),
        *[k.cast(t).alias(f"key{i}") for i, (k, t) in enumerate(zip(key, ("string", "string", "long", "long")))],
        "event_type",
        "source",
        "occurred_at",
        E.payload_amount(payload).alias("amount"),
        E.payload_string(payload, "currency").alias("currency"),
    )


def all_events(log: DataFrame, batches: DataFrame, drops: DataFrame) -> DataFrame:
    """Every valid delivery of an event in any feed.  Exact repeats of a log record or
    of a file's line are one delivery."""
    none, zero = F.lit(""), F.lit(0)
    lines = json_lines(drops.dropDuplicates(["file_path", "line_number"]))
    feeds = [
        feed_events(classify_records(log), "log", "log_time", (F.col("topic"), none, F.col("partition"), F.col("offset"))).distinct(),
        feed_events(
            classify_batch_records(flatten_record_batches(batches)), "batch", "received_at",
            (F.col("batch_id"), F.col("topic_partition"), F.col("position"), zero),
        ),
        feed_events(
            classify_records(lines, value="line", encoding="text"), "drop", "dropped_at",
            (F.col("file_path"), none, F.col("line_number"), zero),
        ),
    ]
    return functools.reduce(DataFrame.unionByName, feeds)


def merged_events(events: DataFrame) -> DataFrame:
    """One row per event: its first copy, the number of copies, and of feeds with one."""
    rest = [c for c in events.columns if c != "event_id"]  # begins with what tells the first copy
    merged = events.groupBy("event_id").agg(
        F.min(F.struct(*rest)).alias("first"),
        F.count(F.lit(1)).alias("copies"),
        functools.reduce(Column.__add__, [F.max((F.col("feed") == i).cast("int")) for i in range(len(FEEDS))]).alias("feeds"),
    )
    feed = F.element_at(F.array(*map(F.lit, FEEDS)), F.col("feed") + 1)
    return merged.select("event_id", "first.*", "copies", "feeds").withColumn("feed", feed)


def net_revenue(merged: DataFrame) -> DataFrame:
    """Revenue per day and currency after refunds and chargebacks.

    Producers send refunds with either sign, so their absolute amount counts; one counts
    on the day it occurs, not on that of the purchase.  Currencies are compared without
    surrounding spaces and in upper case.
    """
    currency = F.upper(F.trim("currency"))
    used = merged.filter(F.col("amount").isNotNull() & F.col("event_type").isin("transaction", "refund", "chargeback"))

    def total(event_type: str, amount: Column) -> Column:
        return F.sum(F.when(F.col("event_type") == event_type, amount).otherwise(0.0))

    totals = used.groupBy(F.to_date("occurred_at").alias("report_date"), F.when(currency != "", currency).alias("currency")).agg(
        total("transaction", F.col("amount")).alias("gross_amount"),
        total("refund", F.abs("amount")).alias("refunded_amount"),
        total("chargeback", F.abs("amount")).alias("charged_back_amount"),
    )
    return totals.withColumn("net_amount", F.col("gross_amount") - F.col("refunded_amount") - F.col("charged_back_amount"))
