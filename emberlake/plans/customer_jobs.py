"""Jobs over customers' events in the record log.  Each takes a session and the
folder holding the input tables, and returns its result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators import customers as C
from emberlake.operators.routing import COORDINATES
from emberlake.session import prepare_session, run_folder
from emberlake.sources.tables import read_log_table, read_table


def _records(spark: SparkSession, tables_dir: str, *payload_fields: str) -> DataFrame:
    prepare_session(spark)
    return C.customer_records(read_log_table(spark, tables_dir), *payload_fields)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def customer_plan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension with history, written as a table: one row per period
    in which a customer kept a plan."""
    periods = C.plan_history(_records(spark, tables_dir, "plan"))
    return _stored(periods, run_folder(spark, "plan-history") + "/customer_plans")


def transaction_plan_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction with the plan its customer had when it occurred."""
    root = run_folder(spark, "plan-asof")
    # Narrow rows of both kinds are stored, so that the log is parsed once.
    both = _records(spark, tables_dir, "plan", "currency").filter(F.col("event_type").isin("transaction", "signup"))
    both = _stored(both, f"{root}/records")
    periods = C.plan_history(both).withColumnRenamed("valid_from", "plan_since")
    sold = both.filter((F.col("event_type") == "transaction") & F.col("amount").isNotNull()).select(
        *COORDINATES, "event_id", "occurred_at", "amount",
        F.when(F.col("currency") != "", F.col("currency")).alias("currency"), "customer_ref",
    )
    return C.as_of(sold, periods, "customer_ref", "occurred_at", "plan_since", "plan", COORDINATES)


def telemetry_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Customers' telemetry sessions, divided by half an hour of inactivity."""
    return C.sessions(_records(spark, tables_dir), gap_seconds)


def purchase_attribution(spark: SparkSession, tables_dir: str, window_seconds: int = 24 * 3600) -> DataFrame:
    """Purchases credited to the page viewed last before them."""
    records = _records(spark, tables_dir, "page", "currency").filter(F.col("event_type").isin("transaction", "page_view"))
    return C.purchase_attribution(_stored(records, run_folder(spark, "attribution") + "/records"), window_seconds)


def weekly_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by the week they were first seen, and how many return later."""
    return C.weekly_retention(_records(spark, tables_dir))


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile table: what all sources together know of each customer."""
    registered, orders = (read_table(spark, tables_dir, name) for name in ("crm_customers", "shop_orders"))
    profiles = C.customer_profiles(_records(spark, tables_dir, "currency"), registered, orders)
    return _stored(profiles, run_folder(spark, "customer-profile") + "/customer_profiles")
