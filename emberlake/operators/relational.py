"""Relational sources: order reports, cursor-based increments and an upsert mirror."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalized_status(col: str = "status") -> Column:
    """Order status trimmed and lower-cased, so 'PAID' and 'Shipped ' fold in."""
    return F.lower(F.trim(F.col(col)))


def order_status_totals(orders: DataFrame) -> DataFrame:
    """Order counts and exact decimal totals per normalized status and currency."""
    return (
        orders.groupBy(normalized_status().alias("status"), "currency")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("order_total").cast("decimal(22,2)").alias("total_amount"),
            F.count_if(F.col("order_total").isNull()).alias("null_totals"),
        )
    )


def order_daily_revenue(orders: DataFrame, excluded_status: str = "cancelled") -> DataFrame:
    """Daily order revenue per currency, leaving out one normalized status."""
    return (
        orders.filter(normalized_status() != excluded_status)
        .groupBy(F.to_date("created_at").alias("order_date"), "currency")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").cast("decimal(22,2)").alias("revenue"))
    )


def cursor_high(source: DataFrame, cursor: str = "updated_at"):
    """The greatest cursor value in the source, fixed at the start of a poll.

    A single aggregate (one value returns to the driver)."""
    return source.agg(F.max(cursor)).first()[0]


def increment(source: DataFrame, after, high, cursor: str = "updated_at", lookback_seconds: int = 0) -> DataFrame:
    """Rows with ``after - lookback < cursor <= high``; all non-null cursors
    when ``after`` is None.  NULL cursors are never returned.

    Both bounds are literals, so the filter reaches the Parquet scan (or the
    JDBC query) as a pushed predicate.
    """
    cond = F.col(cursor).isNotNull()
    if high is not None:
        cond = cond & (F.col(cursor) <= F.lit(high))
    if after is not None:
        low = F.lit(after).cast("timestamp")
        if lookback_seconds:
            low = low - F.make_interval(secs=F.lit(lookback_seconds))
        cond = cond & (F.col(cursor) > low)
    return source.filter(cond)


def merge_increments(mirror: DataFrame | None, changes: DataFrame, key: str = "order_id", cursor: str = "updated_at") -> DataFrame:
    """Apply ordered increments to a mirror keyed by ``key``.

    ``changes`` carries a ``seq`` column: the order in which increments are
    applied.  A change replaces the stored row when its cursor is greater than
    or equal to the stored one, so the survivor per key is the greatest
    (cursor, seq); the mirror's own rows rank below any change of equal cursor.
    Rows with a NULL cursor never enter.  A grouped ``max`` over a struct is
    combined map-side.
    """
    columns = [c for c in changes.columns if c != "seq"]
    incoming = changes.filter(F.col(cursor).isNotNull())
    if mirror is not None:
        incoming = mirror.select(*columns).withColumn("seq", F.lit(-1).cast("long")).unionByName(
            incoming.withColumn("seq", F.col("seq").cast("long"))
        )
    order = F.struct(F.col(cursor).alias("_c"), F.col("seq").alias("_s"), *[F.col(c) for c in columns if c != key])
    best = incoming.groupBy(key).agg(F.max(order).alias("w"))
    return best.select(key, *[F.col(f"w.{c}").alias(c) for c in columns if c != key]).select(*columns)


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the relational reports and polls return; tests compare the jobs with it.
ORDER_STATUS_TOTALS_SQL = """
SELECT lower(trim(status)) AS status, currency, count(*) AS orders,
       CAST(sum(order_total) AS DECIMAL(22,2)) AS total_amount,
       count(*) FILTER (WHERE order_total IS NULL) AS null_totals
FROM shop_orders GROUP BY 1, 2
"""

ORDER_DAILY_REVENUE_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS order_date, currency, count(*) AS orders,
       CAST(sum(order_total) AS DECIMAL(22,2)) AS revenue
FROM shop_orders WHERE lower(trim(status)) <> 'cancelled' GROUP BY 1, 2
"""

ORDER_INCREMENT_SQL = """
SELECT * FROM shop_orders
WHERE updated_at > TIMESTAMPTZ '2025-02-15 00:00:00+00'
  AND updated_at <= (SELECT max(updated_at) FROM shop_orders)
"""

ORDER_LOOKBACK_INCREMENT_SQL = """
SELECT * FROM shop_orders
WHERE updated_at > TIMESTAMPTZ '2025-02-15 00:00:00+00' - INTERVAL 10 MINUTE
  AND updated_at <= (SELECT max(updated_at) FROM shop_orders)
"""

CUSTOMER_INCREMENT_SQL = """
SELECT * FROM crm_customers
WHERE updated_at > TIMESTAMPTZ '2025-03-01 00:00:00+00'
  AND updated_at <= (SELECT max(updated_at) FROM crm_customers)
"""
