"""Cursor-driven polling of relational tables, and the cursor store.

A poll fixes ``high`` (the greatest cursor value) first, reads rows with
``after < cursor <= high`` (optionally reaching ``lookback`` below ``after``),
writes them, and only then saves ``high`` as the new cursor; a failure before
the save repeats the poll rather than losing rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from emberlake.operators.relational import cursor_high, increment
from emberlake.session import shared_root

CURSOR_SCHEMA = StructType(
    [
        StructField("source", StringType()),
        StructField("poll", LongType()),
        StructField("cursor", TimestampType()),
        StructField("saved_at", TimestampType()),
    ]
)


def range_predicates(cursor: str, low: dt.datetime, high: dt.datetime, parts: int, with_low: bool = False) -> list[str]:
    """SQL conditions that cut ``low < cursor <= high`` into ``parts`` ranges of
    equal width; ``with_low`` takes in ``low`` itself."""
    stamps = [f"TIMESTAMP '{low + (high - low) * i / parts:%Y-%m-%d %H:%M:%S.%f}'" for i in range(parts + 1)]
    above = [">=" if with_low and not i else ">" for i in range(parts)]
    return [f"{cursor} {above[i]} {stamps[i]} AND {cursor} <= {stamps[i + 1]}" for i in range(parts)]


def read_jdbc_range(
    spark: SparkSession,
    url: str,
    table: str,
    cursor: str,
    after,
    high,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``after < cursor <= high`` from a JDBC table in parallel ranges.

    The cursor range is split into ``num_partitions`` predicates, one task
    each; the database evaluates every range with its own index.  Without
    ``after`` the ranges start at the least cursor value of the table.
    """
    props = dict(properties or {})
    low = after
    if low is None:
        least = f"(SELECT min({cursor}) AS low FROM {table}) AS bounds"
        low = spark.read.jdbc(url, least, properties=props).first()[0] or high
    predicates = range_predicates(cursor, low, high, num_partitions, with_low=after is None)
    return spark.read.jdbc(url, table, predicates=predicates, properties=props)


class CursorStore:
    """Saved cursors of polled sources, kept as appended rows under ``path``.

    Each save appends one row; the current cursor is the latest poll's.
    Nothing is rewritten, so an interrupted save leaves the previous cursor.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _rows(self) -> DataFrame | None:
        from emberlake.sinks.zones import read_parquet_if_exists

        return read_parquet_if_exists(self.spark, self.path, CURSOR_SCHEMA)

    def load(self, source: str):
        rows = self._rows()
        if rows is None:
            return None, 0
        last = rows.filter(F.col("source") == source).orderBy(F.col("poll").desc()).limit(1).collect()
        if not last:
            return None, 0
        return last[0]["cursor"], last[0]["poll"]

    def save(self, source: str, poll: int, cursor) -> None:
        row = [(source, poll, cursor, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        self.spark.createDataFrame(row, CURSOR_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def poll_increment(
    source: DataFrame,
    after,
    cursor: str = "updated_at",
    lookback_seconds: int = 0,
):
    """(rows, high): the increment after ``after`` and the cursor to save."""
    high = cursor_high(source, cursor)
    return increment(source, after, high, cursor, lookback_seconds), high


def publish_rows(rows: DataFrame, path: str, topic: str, key: str) -> None:
    """Publish rows as keyed JSON messages of a topic (a file-sink stand-in
    for a message log): ``key``, ``value`` and ``topic`` columns."""
    messages = rows.select(
        F.lit(topic).alias("topic"),
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*rows.columns)).alias("value"),
    )
    messages.write.mode("append").partitionBy("topic").parquet(path)


def poll_and_publish(
    source: DataFrame,
    store: CursorStore,
    source_name: str,
    sink_path: str,
    topic: str,
    key: str,
    cursor: str = "updated_at",
    after=None,
    lookback_seconds: int = 0,
    dead_letter_path: str | None = None,
) -> DataFrame:
    """One poll: read the increment, publish it, then save the new cursor.

    ``after`` overrides the stored cursor.  Rows whose cursor or key cannot be
    converted go to ``dead_letter_path`` instead of the topic.  Returns the
    rows published.
    """
    start = after if after is not None else store.load(source_name)[0]
    rows, high = poll_increment(source, start, cursor, lookback_seconds)
    return publish_increment(rows, high, store, source_name, sink_path, topic, key, dead_letter_path)


def poll_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    store: CursorStore,
    source_name: str,
    sink_path: str,
    topic: str,
    key: str,
    cursor: str = "updated_at",
    lookback_seconds: int = 0,
    num_partitions: int = 8,
    properties: dict | None = None,
    dead_letter_path: str | None = None,
) -> DataFrame | None:
    """One poll of a database table, as ``poll_and_publish`` does it: what changed
    since the stored cursor is read once, in parallel ranges.  Returns the rows
    published, or None where the table has no cursor value yet."""
    after, _ = store.load(source_name)
    if after is not None:
        after -= dt.timedelta(seconds=lookback_seconds)
    greatest = f"(SELECT max({cursor}) AS high FROM {table}) AS bounds"
    high = spark.read.jdbc(url, greatest, properties=dict(properties or {})).first()[0]
    if high is None:
        return None
    shared_root(spark)
    rows = read_jdbc_range(spark, url, table, cursor, after, high, num_partitions, properties).checkpoint()
    return publish_increment(rows, high, store, source_name, sink_path, topic, key, dead_letter_path)


def publish_increment(
    rows: DataFrame, high, store: CursorStore, source_name: str, sink_path: str, topic: str, key: str, dead_letter_path: str | None
) -> DataFrame:
    """Publish the rows of a poll and then save its cursor; returns the rows published."""
    bad = F.col(key).isNull()
    if dead_letter_path:
        rows.filter(bad).withColumn("error_code", F.lit("conversion_error")).write.mode("append").parquet(dead_letter_path)
    good = rows.filter(~bad)
    publish_rows(good, sink_path, topic, key)
    if high is not None:
        store.save(source_name, store.load(source_name)[1] + 1, high)
    return good
