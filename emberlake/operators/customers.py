"""What customers did over time: their plans, sessions, purchases and return.

A single customer can hold a large part of the log.  Orders within a customer are
therefore taken from one global sort (see ``operators.series``), and everything else
is an aggregate that combines before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions import envelope as E
from emberlake.operators.log_reports import seconds_between
from emberlake.operators.routing import ACCEPTED, COORDINATES, classify_records, distinct_coordinates
from emberlake.operators.series import carried, in_order
from emberlake.operators.transactions import customer_key

PLAN_HISTORY_COLUMNS = ["customer_ref", "plan", "valid_from", "valid_to", "is_current"]


def customer_records(log: DataFrame, *payload_fields: str) -> DataFrame:
    """Accepted records of the log, each once, with ``customer_ref`` (the payload's
    ``customer_id`` as given) and the named payload texts; NULL where the payload
    has no such string."""
    payload = F.col("payload")
    return distinct_coordinates(
        classify_records(log)
        .filter(F.col("outcome") == ACCEPTED)
        .select(
            *COORDINATES, "log_time", "event_id", "event_type", "occurred_at",
            E.payload_string(payload, "customer_id").alias("customer_ref"),
            E.payload_amount(payload).alias("amount"),
            *[E.payload_string(payload, name).alias(name) for name in payload_fields],
        )
    )


def first_deliveries(records: DataFrame) -> DataFrame:
    """One record per event id: the one delivered first."""
    delivered = ["log_time", *COORDINATES]
    rest = [c for c in records.columns if c not in (*delivered, "event_id")]
    first = records.groupBy("event_id").agg(F.min(F.struct(*delivered, *rest)).alias("first"))
    return first.select("event_id", "first.*")


def plan_history(records: DataFrame) -> DataFrame:
    """Which plan each customer had, from when to when, by its ``signup`` events.

    ``records`` carry ``customer_ref`` and ``plan``.  Events take their place by when
    they occurred; of several at one instant the last delivered counts.  Successive
    events with the same plan form one period, so copies change nothing.
    """
    signups = records.filter((F.col("event_type") == "signup") & (F.col("customer_ref") != "") & (F.col("plan") != ""))
    latest = F.max(F.struct("log_time", *COORDINATES, "plan"))
    signups = signups.groupBy("customer_ref", "occurred_at").agg(latest.alias("last")).select(
        "customer_ref", "occurred_at", "last.plan"
    )
    key = ["customer_ref"]
    signups = carried(in_order(signups, [*key, "occurred_at"]), key, F.lit(True), F.col("plan"), "plan_before", before=True)
    changes = signups.filter(~F.col("plan").eqNullSafe(F.col("plan_before"))).select("customer_ref", "plan", "occurred_at")
    backwards = in_order(changes, [*key, F.desc("occurred_at")])
    periods = carried(backwards, key, F.lit(True), F.col("occurred_at"), "valid_to", before=True)
    return periods.select(
        "customer_ref", "plan", F.col("occurred_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def as_of(facts: DataFrame, changes: DataFrame, key: str, time: str, since: str, value: str, order: list[str]) -> DataFrame:
    """``facts`` with ``value`` and ``since`` of the last of ``changes`` that has the
    same ``key`` and happened at or before the fact's ``time``; NULL if there is none.

    Both are sorted together by key and time, and each change is carried forward over
    the facts that follow it, so neither a hot key nor a long history gathers in one
    task.  Changes at one instant apply in order of ``value``, the greatest last;
    ``order`` names columns that tell facts apart.  Facts without a key skip the sort.
    """
    known = facts.filter(F.col(key).isNotNull()).withColumn("_change", F.lit(False))
    steps = changes.select(key, F.col(since).alias(time), F.col(value).alias("_value")).withColumn("_change", F.lit(True))
    both = known.unionByName(steps, allowMissingColumns=True)
    both = in_order(both, [key, time, F.desc("_change"), "_value", *order])
    both = carried(both, [key], F.col("_change"), F.struct("_value", time), "_last")
    matched = both.filter(~F.col("_change")).select(
        *facts.columns, F.col("_last._value").alias(value), F.col(f"_last.{time}").alias(since)
    )
    return matched.unionByName(facts.filter(F.col(key).isNull()), allowMissingColumns=True)


def sessions(records: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each customer's telemetry divided into sessions by inactivity: an event more
    than ``gap_seconds`` after the one before starts a new one.  Redelivered events
    count once.  Sessions may cross midnight and have no greatest length."""
    telemetry = records.filter((F.col("topic") == "events.telemetry") & F.col("customer_ref").isNotNull())
    events = first_deliveries(telemetry).select("customer_ref", "occurred_at", "event_id", "event_type")
    key = ["customer_ref"]
    rows = carried(in_order(events, [*key, "occurred_at", "event_id"]), key, F.lit(True), F.col("occurred_at"), "before", before=True)
    starts = F.col("before").isNull() | (seconds_between(F.col("occurred_at"), F.col("before")) > gap_seconds)
    rows = carried(rows, key, starts, F.col("occurred_at"), "session_start")
    return rows.groupBy("customer_ref", "session_start").agg(
        F.max("occurred_at").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "page_view").alias("page_views"),
    )


def purchase_attribution(records: DataFrame, window_seconds: int = 24 * 3600) -> DataFrame:
    """Purchases and their amount per currency and page: the page that the customer
    viewed last before the purchase, at most ``window_seconds`` earlier.

    ``records`` carry ``customer_ref``, ``page`` and ``currency``.  Purchases and views
    count once however often they were delivered.  Of views at one instant the one
    with the greatest event id counts.
    """
    bought = records.filter((F.col("event_type") == "transaction") & F.col("amount").isNotNull())
    bought = first_deliveries(bought.drop("page")).withColumn("currency", F.when(F.col("currency") != "", F.col("currency")))
    viewed = records.filter((F.col("event_type") == "page_view") & F.col("customer_ref").isNotNull() & F.col("page").isNotNull())
    viewed = first_deliveries(viewed).select("customer_ref", F.col("occurred_at").alias("viewed_at"), F.struct("event_id", "page").alias("view"))
    seen = as_of(bought, viewed, "customer_ref", "occurred_at", "viewed_at", "view", ["event_id"])
    recent = seconds_between(F.col("occurred_at"), F.col("viewed_at")) <= window_seconds
    return seen.groupBy(F.when(recent, F.col("view.page")).alias("page"), "currency").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("amount")
    )


def weekly_retention(records: DataFrame) -> DataFrame:
    """How many customers first seen in a week are active that many weeks later.

    Each customer is reduced to the weeks it was active in before anything is counted,
    so a busy one weighs no more than others.  Weeks start on Monday.
    """
    known = records.filter(F.col("customer_ref").isNotNull())
    weeks = known.select("customer_ref", F.to_date(F.date_trunc("week", "occurred_at")).alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("customer_ref"))  # a customer has at most one row a week
    cohorts = weeks.withColumn("cohort_week", first).groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = cohorts.filter("week = cohort_week").select("cohort_week", F.col("active_customers").alias("cohort_size"))
    return cohorts.join(sizes, "cohort_week").select(
        "cohort_week",
        (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def customer_profiles(records: DataFrame, registered: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per customer that any source knows: registration, orders, transactions
    and telemetry, and when it was first and last seen.

    ``records`` carry ``customer_ref`` and ``currency``.  Copies of an event count once;
    they are reduced per customer and event first, so a busy customer is counted from
    partial sums.
    """
    known = records.filter(F.col("customer_ref") != "")
    sold = (F.col("event_type") == "transaction") & F.col("amount").isNotNull()
    currency = F.when(F.col("currency") != "", F.col("currency")).alias("currency")
    latest = F.max(F.when(sold, F.struct("occurred_at", "log_time", *COORDINATES, "amount", currency)))
    events = known.groupBy("customer_ref", "event_id").agg(
        latest.alias("last_sale"),
        F.max(F.col("topic") == "events.telemetry").cast("long").alias("telemetry_events"),
        F.min("occurred_at").alias("first_seen"),
        F.max("occurred_at").alias("last_seen"),
    ).withColumn("transactions", F.col("last_sale").isNotNull().cast("long"))
    bought = orders.filter(F.col("customer_id").isNotNull()).select(
        customer_key().alias("customer_ref"), F.lit(1).cast("long").alias("orders"),
        F.col("created_at").alias("first_seen"), F.col("created_at").alias("last_seen"),
    )
    listed = registered.select(customer_key().alias("customer_ref"), F.lit(True).alias("registered"), "country_code", "segment")
    together = events.drop("event_id").unionByName(bought, allowMissingColumns=True).unionByName(listed, allowMissingColumns=True)
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("orders", "transactions", "telemetry_events")]
    profiles = together.groupBy("customer_ref").agg(
        F.coalesce(F.max("registered"), F.lit(False)).alias("registered"),
        F.max("country_code").alias("country_code"),
        F.max("segment").alias("segment"),
        *counts,
        F.max("last_sale").alias("last_sale"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return profiles.select(
        "customer_ref", "registered", "country_code", "segment", "orders", "transactions",
        F.col("last_sale.amount").alias("last_amount"), F.col("last_sale.currency").alias("last_currency"),
        "telemetry_events", "first_seen", "last_seen",
    )
